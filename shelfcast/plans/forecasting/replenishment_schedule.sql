-- uses: weeks_of_supply
WITH running AS (
    SELECT customer, sku, step, week_end, greatest(rounded, 0) AS demand,
           greatest(sum(demand) OVER (PARTITION BY customer, sku ORDER BY step) - on_hand, 0) AS lacking
    FROM forecast_steps JOIN weeks_of_supply USING (customer, sku)
    WHERE on_hand IS NOT NULL
)
SELECT sku, step, week_end, count(*) AS counted_series, count(*) FILTER (needed > 0) AS short_series,
       sum(demand)::BIGINT AS demand_units, sum(needed)::BIGINT AS needed_units
FROM (SELECT *, lacking - lag(lacking, 1, 0) OVER (PARTITION BY customer, sku ORDER BY step) AS needed FROM running)
GROUP BY sku, step, week_end
