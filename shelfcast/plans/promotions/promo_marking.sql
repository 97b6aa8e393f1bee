-- uses: promo_matches
SELECT m.row_seq, m.customer, m.sku, m.week_end, m.units, (p.promo_seq IS NOT NULL)::INT AS promo,
       CASE WHEN p.promo_seq IS NULL THEN 0 ELSE p.discount END AS discount
FROM master_history m
LEFT JOIN promo_matches p ON p.row_seq = m.row_seq AND p.wins
