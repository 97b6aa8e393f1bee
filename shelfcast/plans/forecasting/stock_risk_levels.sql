-- uses: weeks_of_supply as supply
SELECT sku, count(*) AS series_count, count(*) FILTER (on_hand IS NULL) AS uncounted_series,
       count(*) FILTER (on_hand = 0) AS out_series,
       count(*) FILTER (on_hand > 0 AND weeks_of_supply < 4) AS high_risk_series,
       count(*) FILTER (on_hand > 0 AND weeks_of_supply >= 4) AS low_risk_series,
       count(*) FILTER (on_hand > 0 AND weeks_of_supply IS NULL) AS covered_series,
       coalesce(sum(shortfall_units), 0)::BIGINT AS shortfall_units
FROM supply
GROUP BY sku
