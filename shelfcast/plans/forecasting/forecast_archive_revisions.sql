-- uses: last_two_histories as forecast_history, forecast_steps
SELECT customer, sku, week_end, max(rounded) FILTER (NOT is_current) AS previous_units,
       max(rounded) FILTER (is_current) AS current_units, current_units - previous_units AS revision_units
FROM (SELECT *, origin = (SELECT max(week_end) FROM master_history) AS is_current FROM forecast_steps)
GROUP BY customer, sku, week_end
