-- uses: own_origin_history as forecast_history, forecast_steps
SELECT customer, sku, week_end, rows_seen, s.lags[1] AS lag_1, list_avg(s.dated) AS rolling_12, predicted
FROM forecast_steps
JOIN forecast_starts s USING (customer, sku)
JOIN (SELECT customer, sku, count(*) AS rows_seen FROM forecast_history GROUP BY ALL) USING (customer, sku)
WHERE step = 1
