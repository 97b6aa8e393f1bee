-- uses: current_history as forecast_history, forecast_steps, latest_feed_reports
SELECT customer, step, week_end, count(*) AS forecast_rows, count(units) AS compared_rows,
       coalesce(sum(rounded) FILTER (units IS NOT NULL), 0)::BIGINT AS forecast_units,
       coalesce(sum(units), 0)::BIGINT AS actual_units, coalesce(sum(abs(units - rounded)), 0)::BIGINT AS abs_error,
       abs_error / nullif(actual_units, 0) AS weighted_error
FROM forecast_steps
LEFT JOIN latest_feed_reports USING (customer, sku, week_end)
GROUP BY customer, step, week_end
