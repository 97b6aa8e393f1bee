-- uses: training_table_build
SELECT row_seq, customer, sku, week_end, units, max(week_end) OVER () - 56 AS cutoff,
       CASE WHEN week_end <= cutoff THEN 'train' ELSE 'holdout' END AS split, ln(1 + units) AS log_units
FROM training_table_build
