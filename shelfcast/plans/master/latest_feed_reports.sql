-- uses: accepted_feed_rows
SELECT customer, sku, week_end, units, received_at, count(*) OVER same_week AS report_count
FROM accepted_feed_rows
WHERE week_end IS NOT NULL
WINDOW same_week AS (PARTITION BY customer, sku, week_end)
QUALIFY row_number() OVER (same_week ORDER BY received_at DESC, row_seq DESC, units DESC) = 1
