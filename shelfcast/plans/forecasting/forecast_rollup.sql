-- uses: current_history as forecast_history, forecast_steps
SELECT scope, member, step, week_end, count(*) AS series_count, sum(rounded)::BIGINT AS forecast_units,
       (sum(sum(rounded)) OVER (PARTITION BY scope, member ORDER BY step))::BIGINT AS cumulative_units
FROM (
    SELECT *, unnest(['all', 'customer', 'sku']) AS scope, unnest(['', customer, sku]) AS member FROM forecast_steps
)
GROUP BY scope, member, step, week_end
