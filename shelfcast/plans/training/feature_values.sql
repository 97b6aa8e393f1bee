-- The training table with one row per feature, and each row's side of the holdout cutoff.
-- uses: holdout_split
UNPIVOT (SELECT t.*, s.split FROM training_table_build t JOIN holdout_split s USING (row_seq))
ON COLUMNS(* EXCLUDE (row_seq, customer, sku, week_end, units, split))
INTO NAME feature VALUE amount
