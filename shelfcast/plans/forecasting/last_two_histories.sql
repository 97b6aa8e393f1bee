-- The current history, and the dated history of a week before.
-- uses: current_history
SELECT * FROM current_history
UNION ALL
SELECT * REPLACE (origin - 7 AS origin) FROM current_history c WHERE week_end <= c.origin - 7
