-- uses: dated_history
SELECT customer, sku, week_end, arg_max(units, row_seq) AS units FROM dated_history GROUP BY ALL
