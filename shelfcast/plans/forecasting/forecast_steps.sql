-- Twelve recursive steps of the saved model from every start.
-- uses: forecast_starts, model_leaves, promo_calendar_load
WITH RECURSIVE plan AS (
    SELECT s.sku, day, coalesce(arg_max_null(discount, promo_seq), 0) AS discount
    FROM (SELECT DISTINCT sku, origin + 7 * unnest(range(1, 13))::INT AS day FROM forecast_starts) s
    JOIN promo_calendar_load p ON p.sku = s.sku AND day BETWEEN start_date AND end_date
    GROUP BY ALL
), steps AS (
    SELECT customer, sku, origin, follows_plan, undated, dated, lags, flags,
           0 AS step, origin AS week_end, 0::DOUBLE AS discount, NULL::DOUBLE AS predicted
    FROM forecast_starts
    UNION ALL (
        WITH upcoming AS (
            SELECT s.* EXCLUDE (discount, predicted), s.week_end + 7 AS day, undated || dated AS recent,
                   (p.day IS NOT NULL)::INT AS promo, coalesce(p.discount, 0) AS discount
            FROM steps s
            LEFT JOIN plan p ON p.sku = s.sku AND p.day = CASE WHEN follows_plan THEN s.week_end + 7 END
            WHERE step < 12
        ), described AS (
            SELECT customer, sku, origin, follows_plan, MAP {
                'week': week(day), 'month': month(day), 'quarter': quarter(day), 'year': year(day),
                'weekofyear': week(day), 'weekday': isodow(day) - 1,
                'rolling_2': list_avg(recent[:2]), 'rolling_3': list_avg(recent[:3]), 'rolling_4': list_avg(recent[:4]),
                'rolling_6': list_avg(recent[:6]), 'rolling_12': list_avg(recent[:12]),
                'lag_1': lags[1], 'lag_2': lags[2], 'lag_3': lags[3], 'lag_4': lags[4], 'lag_6': lags[6],
                'lag_12': lags[12], 'promo': promo, 'discount': discount,
                'promo_lag_1': flags[1], 'promo_lag_2': flags[2], 'promo_lag_3': flags[3]
            } AS features
            FROM upcoming
        ), scored AS (
            SELECT customer, sku, origin, follows_plan, exp(sum(leaf_value ORDER BY tree_number)) - 1 AS predicted
            FROM described
            JOIN model_leaves ON len([t FOR t IN tests IF (features[t.feature] < t.threshold) <> t.below]) = 0
            GROUP BY ALL
        )
        SELECT customer, sku, origin, follows_plan, undated, [predicted] || dated, [predicted] || lags,
               [promo] || flags, step + 1, day, discount, predicted
        FROM upcoming JOIN scored USING (customer, sku, origin, follows_plan)
    )
)
SELECT *, flags[1] AS promo, round_even(predicted, 0)::BIGINT AS rounded FROM steps WHERE step > 0
