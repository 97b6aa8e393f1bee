-- uses: holdout_residuals
SELECT scope, member, count(*) AS row_count, sum(units)::BIGINT AS actual_units,
       sqrt(avg(residual * residual)) AS rmse_units, avg(abs(residual)) AS mae_units, avg(residual) AS mean_residual,
       sum(abs(residual)) / nullif(sum(units), 0) AS weighted_error
FROM (
    SELECT *, unnest(['all', 'customer', 'sku', 'week']) AS scope,
           unnest(['', customer, sku, week_end::VARCHAR]) AS member
    FROM holdout_residuals
)
GROUP BY scope, member
