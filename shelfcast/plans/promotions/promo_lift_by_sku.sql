-- uses: promo_marking
SELECT sku, count(DISTINCT customer) AS series_count, count(*) AS promo_rows, sum(units)::BIGINT AS promo_units,
       sum(baseline) AS baseline_units, sum(units) / nullif(sum(baseline), 0) AS lift_ratio
FROM (
    SELECT *, avg(units) FILTER (promo = 0) OVER (PARTITION BY customer, sku) AS baseline
    FROM promo_marking WHERE week_end IS NOT NULL
)
WHERE promo = 1 AND baseline IS NOT NULL
GROUP BY sku
