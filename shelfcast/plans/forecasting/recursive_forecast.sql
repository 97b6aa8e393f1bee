-- uses: current_history as forecast_history, forecast_steps
SELECT customer, sku, step, week_end, predicted FROM forecast_steps
