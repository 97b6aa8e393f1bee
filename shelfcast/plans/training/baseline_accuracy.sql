-- uses: holdout_residuals
SELECT customer, method, count(*) AS row_count, sqrt(avg((units - guess) ** 2)) AS rmse_units,
       avg(abs(units - guess)) AS mae_units, mae_units / nullif(avg(abs(units - lag_1)), 0) AS relative_mae
FROM (
    SELECT t.*, unnest(['saved_model', 'lag_1', 'rolling_4', 'rolling_12']) AS method,
           unnest([predicted, lag_1, rolling_4, rolling_12]) AS guess
    FROM holdout_residuals JOIN training_table_build t USING (row_seq)
)
GROUP BY customer, method
