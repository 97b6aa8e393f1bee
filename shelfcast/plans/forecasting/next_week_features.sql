-- uses: first_states as forecast_states, state_features
SELECT * FROM state_features
