-- All feed rows with their cleaned values and the reason, if any, to reject them.
-- uses: parsed_cells
WITH stacked AS (
    SELECT 'two_channel' AS layout, row_seq, feed_id, received_at, sku, item_text,
           week_end AS date_text, retail_units AS first_cell, direct_units AS second_cell
    FROM feed_two_channel
    UNION ALL
    SELECT 'week_end', row_seq, feed_id, received_at, sku, item_text, week_end, net_units, '0' FROM feed_week_end
    UNION ALL
    SELECT 'week_start', row_seq, feed_id, received_at, sku, item_text, week_start, net_units, '0'
    FROM feed_week_start
)
SELECT s.*, r.customer,
       d.as_date + CASE WHEN s.layout = 'week_start' THEN 7 ELSE 0 END AS week_end,
       a.as_number AS first_number, b.as_number AS second_number,
       coalesce(a.as_number, 0) + coalesce(b.as_number, 0) AS net,
       d.as_date IS NULL AND coalesce(trim(date_text, ' '), '') <> '' AS bad_date,
       CASE
           WHEN r.customer IS NULL THEN 'unregistered_feed'
           WHEN sku IS NULL THEN 'null_sku'
           WHEN regexp_full_match(sku, '[\pZ\t-\r\x85]*') THEN 'blank_sku'
           WHEN bad_date THEN 'bad_date'
       END AS reason
FROM stacked s
LEFT JOIN feed_registry r ON r.feed_id = s.feed_id
LEFT JOIN parsed_cells d ON d.cell = date_text
LEFT JOIN parsed_cells a ON a.cell = first_cell
LEFT JOIN parsed_cells b ON b.cell = second_cell
