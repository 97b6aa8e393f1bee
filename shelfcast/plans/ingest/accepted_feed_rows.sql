-- uses: screened_feed_rows
SELECT *, trunc(greatest(net, 0))::BIGINT AS units, week(week_end)::INT AS fw, month(week_end)::INT AS month,
       quarter(week_end)::INT AS quarter, year(week_end)::INT AS year
FROM screened_feed_rows
WHERE reason IS NULL
