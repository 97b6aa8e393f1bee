-- uses: dated_history
SELECT sku, week(week_end)::INT AS fw, count(*) AS row_count, avg(units) AS mean_units,
       avg(units) / nullif(any_value(overall), 0) AS season_index
FROM (SELECT *, avg(units) OVER (PARTITION BY sku) AS overall FROM dated_history)
GROUP BY sku, fw
