-- uses: dated_history
WITH periods AS (
    SELECT *, unnest([strftime(week_end, '%Y'), strftime(week_end, '%Y-Q') || quarter(week_end),
                      strftime(week_end, '%Y-%m')]) AS period
    FROM dated_history
), scoped AS (
    SELECT 'customer' AS scope, customer, period, sku, units FROM periods
    UNION ALL SELECT 'all', '', period, sku, units FROM periods
)
SELECT scope, customer, period, count(*) AS row_count, sum(units)::BIGINT AS units,
       count(DISTINCT sku) FILTER (scoped.units > 0) AS selling_skus
FROM scoped
GROUP BY scope, customer, period
