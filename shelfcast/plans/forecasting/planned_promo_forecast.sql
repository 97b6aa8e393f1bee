-- uses: planned_history as forecast_history, forecast_steps
SELECT customer, sku, step, week_end, max(promo) FILTER (follows_plan) AS promo,
       max(discount) FILTER (follows_plan) AS discount, max(s.predicted) FILTER (follows_plan) AS predicted,
       max(s.predicted) FILTER (NOT follows_plan) AS predicted_without
FROM forecast_steps s
GROUP BY customer, sku, step, week_end
