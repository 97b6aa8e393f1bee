-- uses: momentum_states as forecast_states, state_features
SELECT *, 0.5 * lag_1 + 0.5 * rolling_2 + 2 * promo_lag_1 AS predicted,
       round_even(predicted, 0)::BIGINT AS rounded_units
FROM state_features
