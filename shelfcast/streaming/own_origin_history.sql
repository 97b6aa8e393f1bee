-- The dated history, with each series' own latest date as its origin.
-- uses: promo_marking
SELECT *, max(week_end) OVER (PARTITION BY customer, sku) AS origin, false AS follows_plan
FROM promo_marking
WHERE week_end IS NOT NULL
