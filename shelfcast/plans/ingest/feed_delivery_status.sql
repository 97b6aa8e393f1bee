-- uses: accepted_feed_rows
SELECT r.customer, count(week_end) AS row_count, count(DISTINCT week_end) AS reported_weeks,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - week_end > 7) AS late_rows,
       max(week_end) AS last_week_end, max(received_at) AS last_received_at,
       (((SELECT max(week_end) FROM accepted_feed_rows) - max(week_end)) // 7)::INT AS weeks_behind
FROM feed_registry r
LEFT JOIN accepted_feed_rows a ON a.customer = r.customer AND week_end IS NOT NULL
GROUP BY r.customer
