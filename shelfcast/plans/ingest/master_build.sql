-- uses: accepted_feed_rows
SELECT layout, row_seq, customer, sku, week_end, units, fw, month, quarter, year FROM accepted_feed_rows
