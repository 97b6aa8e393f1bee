-- uses: holdout_leaves
SELECT tree_number AS tree_count, count(units) AS row_count,
       sqrt(avg((output - ln(1 + units)) ** 2)) AS rmse_log, sqrt(avg((exp(output) - 1 - units) ** 2)) AS rmse_units
FROM (SELECT DISTINCT tree_number FROM model_leaves)
LEFT JOIN (
    SELECT *, sum(leaf_value) OVER (PARTITION BY row_seq ORDER BY tree_number) AS output FROM holdout_leaves
) USING (tree_number)
GROUP BY tree_number
