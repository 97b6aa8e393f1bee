-- The true values of the distinct counts that approx_weekly_reach estimates.
-- uses: dated_history
WITH selling AS (SELECT * FROM dated_history WHERE units > 0)
SELECT sunday AS week_end, count(*) AS row_count, sum(units)::BIGINT AS units, count(DISTINCT sku) AS skus,
       count(DISTINCT customer) AS customers, count(DISTINCT (customer, sku)) AS series,
       (SELECT count(DISTINCT (t.customer, t.sku)) FROM selling t WHERE t.sunday BETWEEN s.sunday - 77 AND s.sunday)
           AS series_12_weeks
FROM selling s
GROUP BY sunday
