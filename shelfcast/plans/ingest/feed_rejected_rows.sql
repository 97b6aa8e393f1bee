-- uses: screened_feed_rows
SELECT layout, row_seq, feed_id, sku, date_text, reason FROM screened_feed_rows WHERE reason IS NOT NULL
