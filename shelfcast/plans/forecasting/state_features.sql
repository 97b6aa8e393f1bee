-- The features that each row of forecast_states gives for its week_end, without planned promotions.
SELECT * EXCLUDE (recent, lags, flags),
       week(week_end)::INT AS week, month(week_end)::INT AS month, quarter(week_end)::INT AS quarter,
       year(week_end)::INT AS year, week(week_end)::INT AS weekofyear, (isodow(week_end) - 1)::INT AS weekday,
       list_avg(recent[:2]) AS rolling_2, list_avg(recent[:3]) AS rolling_3, list_avg(recent[:4]) AS rolling_4,
       list_avg(recent[:6]) AS rolling_6, list_avg(recent[:12]) AS rolling_12,
       lags[1] AS lag_1, lags[2] AS lag_2, lags[3] AS lag_3, lags[4] AS lag_4, lags[6] AS lag_6, lags[12] AS lag_12,
       0 AS promo, 0::DOUBLE AS discount, flags[1] AS promo_lag_1, flags[2] AS promo_lag_2, flags[3] AS promo_lag_3
FROM forecast_states
