-- Per series and origin of forecast_history: its last rows, and its units and flags by week, newest first.
SELECT customer, sku, origin, follows_plan,
       [r.units::DOUBLE FOR r IN reports IF r.age IS NULL] AS undated,
       [r.units::DOUBLE FOR r IN reports IF r.age IS NOT NULL][:12] AS dated,
       [coalesce([r.units::DOUBLE FOR r IN reports IF r.age = 7 * k][-1], 0) FOR k IN range(12)] AS lags,
       [coalesce([r.promo FOR r IN reports IF r.age = 7 * k][-1], 0) FOR k IN range(3)] AS flags
FROM (
    SELECT customer, sku, origin, follows_plan,
           list({'age': origin - week_end, 'units': units, 'promo': promo}
                ORDER BY week_end DESC NULLS FIRST, row_seq DESC) AS reports
    FROM forecast_history
    GROUP BY customer, sku, origin, follows_plan
    HAVING count(week_end) > 0
)
