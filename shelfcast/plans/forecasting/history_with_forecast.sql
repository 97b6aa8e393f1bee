-- uses: promo_marking, recursive_forecast
SELECT customer, sku, 'actual' AS source, row_seq AS seq, week_end, units::DOUBLE AS units, promo, discount
FROM promo_marking
UNION ALL
SELECT customer, sku, 'forecast', step, week_end, predicted, 0, 0 FROM recursive_forecast
