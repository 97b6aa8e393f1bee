-- uses: current_history as forecast_history, forecast_starts
SELECT customer, sku, origin + 7 AS week_end, undated || dated AS recent, lags, flags FROM forecast_starts
