-- uses: promo_matches
SELECT sku, week_end, max(promotions) AS super_promotions, min(price) AS lowest_price, count(*) AS row_count,
       sum(units)::BIGINT AS units
FROM (
    SELECT row_seq, sku, week_end, units, count(*) AS promotions, min(super_promo_price) AS price
    FROM promo_matches WHERE super_promo_price < promo_price GROUP BY ALL
)
GROUP BY sku, week_end
