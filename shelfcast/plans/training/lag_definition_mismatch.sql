-- uses: dated_history
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer, sku ORDER BY week_end, row_seq) AS place FROM dated_history
), first_reports AS (
    SELECT customer, sku, week_end, arg_min(units, row_seq) AS units FROM dated_history GROUP BY ALL
), gaps AS (
    SELECT r.customer, lag_size, abs(by_row.units - coalesce(by_date.units, 0)) AS gap
    FROM (SELECT *, unnest([1, 2, 3, 4, 6, 12]) AS lag_size FROM placed) r
    JOIN placed by_row ON by_row.customer = r.customer AND by_row.sku = r.sku AND by_row.place = r.place - lag_size
    LEFT JOIN first_reports by_date
      ON by_date.customer = r.customer AND by_date.sku = r.sku AND by_date.week_end = r.week_end - 7 * lag_size
)
SELECT customer, lag_size, count(*) AS compared_rows, count(*) FILTER (gap > 0) AS differing_rows,
       avg(gap) AS mean_abs_difference
FROM gaps
GROUP BY ALL
