-- uses: sku_spelling_variants, promo_calendar_load
WITH respelt AS (
    SELECT row_seq, customer, coalesce(main_sku, h.sku) AS sku, h.sku <> main_sku AS changed, units, week_end AS day,
           week_end + (7 - isodow(week_end))::INT AS sunday
    FROM master_history h LEFT JOIN sku_spelling_variants v ON v.sku = h.sku
), weeks AS (
    SELECT customer, sku, sunday AS week_end, arg_max(units, row_seq) AS units, max(row_seq) AS row_seq,
           count(*) AS source_rows, count(*) FILTER (changed) AS respelt_rows,
           count(*) FILTER (day <> sunday) AS moved_rows, arg_max(day, row_seq) AS reported_week_end
    FROM respelt
    GROUP BY customer, sku, sunday, CASE WHEN day IS NULL THEN row_seq END
), promotions AS (
    SELECT coalesce(main_sku, p.sku) AS sku, start_date, end_date, {'seq': promo_seq, 'discount': discount} AS terms
    FROM promo_calendar_load p LEFT JOIN sku_spelling_variants v ON v.sku = p.sku
), matched AS (
    SELECT row_seq, max(terms) FILTER (reported_week_end BETWEEN start_date AND end_date) AS old,
           max(terms) FILTER (week_end BETWEEN start_date AND end_date) AS new
    FROM weeks LEFT JOIN promotions USING (sku)
    GROUP BY row_seq
)
SELECT weeks.*,
       CASE WHEN old IS NULL AND new IS NOT NULL THEN 'gained'
            WHEN old IS NOT NULL AND new IS NULL THEN 'lost'
            WHEN old.discount IS DISTINCT FROM new.discount THEN 'other_discount'
       END AS promo_change
FROM weeks JOIN matched USING (row_seq)
