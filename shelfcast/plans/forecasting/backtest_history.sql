-- The dated history as it stood 12, 24 and 36 weeks before the latest date.
-- uses: current_history
SELECT * FROM (SELECT * REPLACE (origin - unnest([84, 168, 252]) AS origin) FROM current_history)
WHERE week_end <= origin
