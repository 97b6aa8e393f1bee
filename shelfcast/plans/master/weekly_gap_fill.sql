-- uses: dated_history
WITH reported AS (
    SELECT customer, sku, sunday AS week_end, arg_max(units, row_seq) AS units
    FROM dated_history GROUP BY customer, sku, sunday
), spine AS (
    SELECT customer, sku, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM reported GROUP BY customer, sku
)
SELECT customer, sku, week_end, coalesce(r.units, 0) AS units, r.units IS NULL AS is_filled
FROM spine LEFT JOIN reported r USING (customer, sku, week_end)
