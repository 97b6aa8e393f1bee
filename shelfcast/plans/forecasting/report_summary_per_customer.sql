-- What each retailer's workbook must hold.
-- uses: forecast_report
SELECT customer, count(*) AS sku_rows, max(sku) AS first_sku, min(sku) AS last_sku,
       strftime(first_week_end, '%m-%d-%y') AS first_label, strftime(first_week_end + 77, '%m-%d-%y') AS last_label,
       sum(total_forecast)::BIGINT AS total_forecast
FROM forecast_report
GROUP BY customer, first_week_end
