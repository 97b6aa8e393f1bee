-- Each leaf of the saved model, with the tests that a row must pass to reach it.
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true) FROM saved_model
), walk AS (
    SELECT tree_id, 0 AS place, []::STRUCT(feature VARCHAR, threshold DOUBLE, below BOOLEAN)[] AS tests
    FROM saved_model
    UNION ALL
    SELECT tree_id, CASE WHEN below THEN low_child ELSE high_child END,
           list_append(tests, {'feature': feature, 'threshold': threshold, 'below': below})
    FROM walk
    JOIN (SELECT *, unnest([true, false]) AS below FROM nodes WHERE feature IS NOT NULL) USING (tree_id, place)
)
SELECT (dense_rank() OVER (ORDER BY tree_id))::INT AS tree_number, tests, leaf_value
FROM walk JOIN nodes USING (tree_id, place)
WHERE feature IS NULL
