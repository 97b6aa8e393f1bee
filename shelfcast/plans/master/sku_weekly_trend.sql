-- uses: dated_history
WITH weeks AS (
    SELECT sku, sunday AS week_end, sum(units)::BIGINT AS units, count(DISTINCT customer) AS customers
    FROM dated_history GROUP BY sku, sunday
)
SELECT w.*, p.units AS prior_week_units, y.units AS prior_year_units, w.units / nullif(y.units, 0) AS year_ratio
FROM weeks w
LEFT JOIN weeks p ON p.sku = w.sku AND p.week_end = w.week_end - 7
LEFT JOIN weeks y ON y.sku = w.sku AND y.week_end = w.week_end - 364
