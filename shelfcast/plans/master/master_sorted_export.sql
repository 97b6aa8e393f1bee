SELECT row_seq, sku, customer, week_end, units, week(week_end)::INT AS fw, month(week_end)::INT AS month,
       quarter(week_end)::INT AS quarter, year(week_end)::INT AS year,
       row_number() OVER (ORDER BY sku, customer, week_end NULLS LAST, row_seq) AS sort_position
FROM master_history
