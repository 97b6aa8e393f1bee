-- uses: holdout_residuals
SELECT bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, count(*) AS row_count,
       avg(predicted) AS mean_predicted, avg(residual) AS mean_residual, stddev_samp(residual) AS stddev_residual
FROM (
    SELECT *, min(predicted) OVER () AS low, (max(predicted) OVER () - low) / 20 AS width,
           CASE WHEN width = 0 THEN 1 ELSE least(floor((predicted - low) / width) + 1, 20) END::INT AS bin
    FROM holdout_residuals
)
GROUP BY bin, low, width
