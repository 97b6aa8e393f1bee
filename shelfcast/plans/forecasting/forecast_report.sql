-- uses: current_history as forecast_history, wide_report
SELECT * FROM wide_report
