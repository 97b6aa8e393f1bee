-- uses: dated_history
SELECT *, row_count / sum(row_count) OVER (PARTITION BY customer) AS row_share,
       weekday = (SELECT isodow(max(week_end)) - 1 FROM master_history) AS on_grid
FROM (
    SELECT customer, (isodow(week_end) - 1)::INT AS weekday, count(*) AS row_count,
           count(DISTINCT sku) AS sku_count, sum(units)::BIGINT AS units
    FROM dated_history GROUP BY ALL
)
