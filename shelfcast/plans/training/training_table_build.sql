-- uses: series_lag_features, promo_marking
SELECT row_seq, customer, sku, week_end, units,
       week(week_end)::INT AS week, month(week_end)::INT AS month, quarter(week_end)::INT AS quarter,
       year(week_end)::INT AS year, week(week_end)::INT AS weekofyear, (isodow(week_end) - 1)::INT AS weekday,
       rolling_2, rolling_3, rolling_4, rolling_6, rolling_12, lag_1, lag_2, lag_3, lag_4, lag_6, lag_12,
       promo, discount, lag(promo, 1) OVER series AS promo_lag_1, lag(promo, 2) OVER series AS promo_lag_2,
       lag(promo, 3) OVER series AS promo_lag_3
FROM series_lag_features
JOIN (SELECT row_seq, promo, discount FROM promo_marking) USING (row_seq)
WINDOW series AS (PARTITION BY customer, sku ORDER BY week_end NULLS LAST, row_seq)
QUALIFY week_end IS NOT NULL AND discount IS NOT NULL AND row_number() OVER series > 12
