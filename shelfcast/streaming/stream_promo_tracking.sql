-- uses: accepted_feed_rows, promo_calendar_load
SELECT promo_seq, sku, discount, count(*) AS row_count, sum(units)::BIGINT AS units,
       min(week_end) AS first_week_end, max(week_end) AS last_week_end
FROM (
    SELECT p.promo_seq, p.sku, p.discount, a.units, a.week_end
    FROM accepted_feed_rows a
    JOIN promo_calendar_load p ON p.sku = a.sku AND a.week_end BETWEEN p.start_date AND p.end_date
    QUALIFY promo_seq = max(promo_seq) OVER (PARTITION BY layout, row_seq)
)
GROUP BY promo_seq, sku, discount
