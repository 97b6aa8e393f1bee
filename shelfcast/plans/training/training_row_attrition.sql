-- uses: promo_marking
SELECT customer, count(*) AS master_rows, count(*) - count(week_end) AS undated_rows,
       count(week_end) FILTER (place <= 12) AS warmup_rows,
       count(week_end) FILTER (place > 12 AND discount IS NULL) AS no_discount_rows,
       count(week_end) FILTER (place > 12 AND discount IS NOT NULL) AS kept_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer, sku ORDER BY week_end NULLS LAST, row_seq) AS place
    FROM promo_marking
)
GROUP BY customer
