-- The report of whichever history stands in for forecast_history.
-- uses: forecast_steps
SELECT customer, sku, min(week_end) AS first_week_end,
       max(rounded) FILTER (step = 1) AS week_01, max(rounded) FILTER (step = 2) AS week_02,
       max(rounded) FILTER (step = 3) AS week_03, max(rounded) FILTER (step = 4) AS week_04,
       max(rounded) FILTER (step = 5) AS week_05, max(rounded) FILTER (step = 6) AS week_06,
       max(rounded) FILTER (step = 7) AS week_07, max(rounded) FILTER (step = 8) AS week_08,
       max(rounded) FILTER (step = 9) AS week_09, max(rounded) FILTER (step = 10) AS week_10,
       max(rounded) FILTER (step = 11) AS week_11, max(rounded) FILTER (step = 12) AS week_12,
       sum(rounded)::BIGINT AS total_forecast, row_number() OVER (ORDER BY customer, sku DESC) AS sort_position
FROM forecast_steps
GROUP BY customer, sku
