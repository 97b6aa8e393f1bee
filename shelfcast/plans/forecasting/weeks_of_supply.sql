-- uses: current_history as forecast_history, forecast_steps
WITH demand AS (
    SELECT customer, sku, step, greatest(rounded, 0) AS units,
           sum(greatest(rounded, 0)) OVER (PARTITION BY customer, sku ORDER BY step) AS so_far
    FROM forecast_steps
), stock AS (
    SELECT customer, sku, counted_on, greatest(s.on_hand, 0) AS on_hand
    FROM stock_snapshots s
    WHERE s.on_hand IS NOT NULL AND counted_on <= (SELECT max(week_end) FROM master_history)
    QUALIFY row_number() OVER (PARTITION BY customer, sku ORDER BY counted_on DESC, s.on_hand) = 1
)
SELECT customer, sku, sum(units)::BIGINT AS demand_units, counted_on, on_hand,
       CASE WHEN on_hand = 0 THEN 0
            ELSE arg_min(step - 1 + (on_hand - (so_far - units)) / units, step) FILTER (so_far >= on_hand)
       END AS weeks_of_supply,
       CASE WHEN on_hand IS NOT NULL THEN greatest(demand_units - on_hand, 0) END AS shortfall_units
FROM demand LEFT JOIN stock USING (customer, sku)
GROUP BY customer, sku, counted_on, on_hand
