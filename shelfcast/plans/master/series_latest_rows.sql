SELECT row_seq, customer, sku, week_end, units, count(*) OVER (PARTITION BY customer, sku, week_end) AS tied_rows
FROM master_history
QUALIFY week_end = max(week_end) OVER (PARTITION BY customer, sku)
