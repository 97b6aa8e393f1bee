WITH spellings AS (
    SELECT sku, count(*) FILTER (sold) AS master_rows, count(*) FILTER (NOT sold) AS promo_rows,
           translate(regexp_replace(sku, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (SELECT sku, true AS sold FROM master_history UNION ALL SELECT sku, false FROM promo_calendar)
    GROUP BY sku
), normalized AS (
    SELECT *, CASE WHEN regexp_full_match(tidy, '\d+(\.0)?')
                   THEN coalesce(nullif(ltrim(split_part(tidy, '.', 1), '0'), ''), '0')
                   ELSE tidy END AS normal_sku
    FROM spellings WHERE tidy <> ''
)
SELECT sku, normal_sku, master_rows, promo_rows,
       first(sku) OVER (PARTITION BY normal_sku ORDER BY master_rows DESC, sku) AS main_sku
FROM normalized
QUALIFY count(*) OVER (PARTITION BY normal_sku) > 1
