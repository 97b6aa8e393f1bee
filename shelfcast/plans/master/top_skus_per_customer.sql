-- uses: dated_history
SELECT customer, year, (row_number() OVER (same_year ORDER BY units DESC, sku))::INT AS sku_rank, sku, units,
       units / sum(units) OVER same_year AS unit_share
FROM (SELECT customer, year(week_end)::INT AS year, sku, sum(units)::BIGINT AS units FROM dated_history GROUP BY ALL)
WHERE units > 0
WINDOW same_year AS (PARTITION BY customer, year)
QUALIFY sku_rank <= 10
