-- uses: parsed_cells
SELECT promo_seq, sku, s.as_date AS start_date, e.as_date AS end_date, m.as_number AS map_price,
       p.as_number AS promo_price, u.as_number AS super_promo_price,
       (m.as_number - p.as_number) / nullif(m.as_number, 0) AS discount,
       CASE
           WHEN regexp_full_match(coalesce(sku, ''), '[\pZ\t-\r\x85]*') THEN 'no_sku'
           WHEN s.as_date IS NULL OR e.as_date IS NULL THEN 'no_dates'
           WHEN e.as_date < s.as_date THEN 'reversed'
           ELSE 'usable'
       END AS status
FROM promo_calendar c
LEFT JOIN parsed_cells s ON s.cell = c.start_date
LEFT JOIN parsed_cells e ON e.cell = c.end_date
LEFT JOIN parsed_cells m ON m.cell = c.map_price
LEFT JOIN parsed_cells p ON p.cell = c.promo_price
LEFT JOIN parsed_cells u ON u.cell = c.super_promo_price
