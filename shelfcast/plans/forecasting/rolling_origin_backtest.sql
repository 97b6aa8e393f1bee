-- uses: backtest_history as forecast_history, forecast_steps, latest_stored_reports
WITH origins AS (
    SELECT max(week_end) - unnest([84, 168, 252]) AS origin FROM master_history
), slots AS (
    SELECT origin, unnest(range(1, 13))::INT AS step FROM origins WHERE origin IS NOT NULL
)
SELECT origin, step, count(predicted) AS forecast_rows, count(units) AS compared_rows,
       sqrt(avg((units - predicted) ** 2)) AS rmse_units, avg(abs(units - predicted)) AS mae_units,
       avg(units - predicted) AS mean_residual
FROM slots
LEFT JOIN forecast_steps USING (origin, step)
LEFT JOIN latest_stored_reports USING (customer, sku, week_end)
GROUP BY origin, step
