-- uses: holdout_split
SELECT row_seq, sku, customer, week_end, row_number() OVER w AS sort_position, (ntile(3) OVER w - 1)::INT AS fold
FROM holdout_split
WHERE split = 'train'
WINDOW w AS (ORDER BY sku, customer, week_end, row_seq)
