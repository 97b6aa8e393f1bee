-- uses: promo_matches
SELECT p.promo_seq, count(m.row_seq) AS covered_rows, count(*) FILTER (m.wins) AS won_rows,
       coalesce(sum(m.units) FILTER (m.wins), 0)::BIGINT AS won_units,
       CASE
           WHEN p.status <> 'usable' THEN 'unusable'
           WHEN p.sku NOT IN (SELECT sku FROM master_history) THEN 'unknown_sku'
           WHEN covered_rows = 0 THEN 'no_week'
           WHEN won_rows = 0 THEN 'overridden'
           ELSE 'effective'
       END AS outcome
FROM promo_calendar_load p
LEFT JOIN promo_matches m ON m.promo_seq = p.promo_seq
GROUP BY p.promo_seq, p.sku, p.status
