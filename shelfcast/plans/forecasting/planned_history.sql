-- The current history twice: for a forecast that follows the promotion plan, and for one that does not.
-- uses: current_history
SELECT * REPLACE (unnest([true, false]) AS follows_plan) FROM current_history
