-- The leaf that each holdout row reaches in each tree.
-- uses: feature_values, model_leaves
SELECT row_seq, customer, sku, week_end, units, tree_number, leaf_value
FROM (
    SELECT row_seq, customer, sku, week_end, units, map_from_entries(list((feature, amount))) AS features
    FROM feature_values WHERE split = 'holdout' GROUP BY ALL
)
JOIN model_leaves ON len([t FOR t IN tests IF (features[t.feature] < t.threshold) <> t.below]) = 0
