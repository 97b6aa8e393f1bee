-- uses: feature_values
SELECT split, feature, count(*) AS row_count, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, stddev_samp(amount) AS stddev_value,
       CASE WHEN min(amount) < max(amount) AND min(units) < max(units) THEN corr(amount, ln(1 + units)) END
           AS target_correlation
FROM feature_values
GROUP BY split, feature
