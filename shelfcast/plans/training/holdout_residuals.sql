-- uses: holdout_leaves
SELECT row_seq, customer, sku, week_end, units, exp(sum(leaf_value ORDER BY tree_number)) - 1 AS predicted,
       units - predicted AS residual
FROM holdout_leaves
GROUP BY row_seq, customer, sku, week_end, units
