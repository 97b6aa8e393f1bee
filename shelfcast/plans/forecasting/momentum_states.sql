-- The state before each of twelve steps of the momentum formula.
-- uses: current_history as forecast_history, forecast_starts
WITH RECURSIVE steps AS (
    SELECT customer, sku, 1 AS step, origin + 7 AS week_end, undated, dated, lags, flags FROM forecast_starts
    UNION ALL
    SELECT customer, sku, step + 1, week_end + 7, undated, [guess] || dated, [guess] || lags, [0] || flags
    FROM (SELECT *, 0.5 * lags[1] + 0.5 * list_avg((undated || dated)[:2]) + 2 * flags[1] AS guess FROM steps)
    WHERE step < 12
)
SELECT customer, sku, step, week_end, undated || dated AS recent, lags, flags FROM steps
