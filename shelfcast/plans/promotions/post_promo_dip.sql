-- uses: training_table_build
SELECT promo, promo_lag_1, promo_lag_2, promo_lag_3, count(*) AS row_count, avg(units) AS mean_units,
       avg(discount) AS mean_discount, sum(units) / nullif(sum(rolling_12), 0) AS recent_ratio
FROM training_table_build
GROUP BY ALL
