-- uses: accepted_feed_rows
SELECT sku, sunday AS week_end, count(*) AS row_count, sum(units)::BIGINT AS units,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - sunday > 7) AS late_rows,
       max(received_at) AS last_received_at
FROM (SELECT *, week_end + (7 - isodow(week_end))::INT AS sunday FROM accepted_feed_rows)
WHERE sunday IS NOT NULL
GROUP BY sku, sunday
