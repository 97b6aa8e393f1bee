-- The marked master as the forecast from its latest date sees it.
-- uses: promo_marking
SELECT *, (SELECT max(week_end) FROM master_history) AS origin, false AS follows_plan FROM promo_marking
