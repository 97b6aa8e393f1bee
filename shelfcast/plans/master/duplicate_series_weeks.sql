-- uses: dated_history
SELECT customer, sku, week_end, count(*) AS row_count, count(DISTINCT units) AS distinct_units,
       arg_min(units, row_seq) AS first_units, arg_max(units, row_seq) AS last_units,
       week_end = max(week_end) OVER (PARTITION BY customer, sku) AS at_series_end
FROM dated_history
GROUP BY customer, sku, week_end
QUALIFY row_count > 1
