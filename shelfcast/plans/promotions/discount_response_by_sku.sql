-- uses: promo_marking
SELECT sku, count(*) AS row_count, sum(promo)::BIGINT AS promo_rows,
       CASE WHEN sum(x * x) >= 1e-9 THEN round(sum(x * ln(1 + units)) / sum(x * x), 6) END AS slope
FROM (
    SELECT *, discount - avg(discount) OVER (PARTITION BY customer, sku) AS x
    FROM promo_marking WHERE week_end IS NOT NULL AND discount IS NOT NULL
)
GROUP BY sku
