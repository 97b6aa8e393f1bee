-- uses: accepted_feed_rows, dated_history
WITH reports AS (
    SELECT customer, sku, week_end, 1 AS side, received_at, row_seq, units
    FROM accepted_feed_rows WHERE week_end IS NOT NULL
    UNION ALL
    SELECT customer, sku, week_end, 0, NULL, row_seq, units FROM dated_history
), lined_up AS (
    SELECT *, lag(units) OVER w AS old_units, row_number() OVER w AS place
    FROM reports
    WINDOW w AS (PARTITION BY customer, sku, week_end ORDER BY side, received_at, row_seq, units)
)
SELECT customer, sku, week_end,
       (row_number() OVER (PARTITION BY customer, sku, week_end ORDER BY place))::INT AS revision,
       old_units, units AS new_units, received_at
FROM lined_up
WHERE units <> old_units
