-- uses: weeks_of_supply
WITH origin AS (SELECT max(week_end) AS day FROM master_history), balance AS (
    SELECT customer, sku, step, week_end,
           sum(greatest(rounded, 0)) OVER (PARTITION BY customer, sku ORDER BY step) - on_hand - (
               SELECT coalesce(sum(o.units), 0) FROM open_orders o
               WHERE o.customer = f.customer AND o.sku = f.sku AND o.units > 0 AND o.due_on <= f.week_end
           ) AS lacking
    FROM forecast_steps f JOIN weeks_of_supply USING (customer, sku)
    WHERE on_hand IS NOT NULL
), needs AS (
    SELECT *, (lacking - greatest(max(lacking) OVER earlier, 0))::BIGINT AS order_units
    FROM balance
    WINDOW earlier AS (PARTITION BY customer, sku ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), leads AS (
    SELECT customer, arg_max(lead_days, term_seq) AS lead_days FROM lead_times WHERE lead_days BETWEEN 0 AND 365
    GROUP BY customer
)
SELECT customer, sku, step, week_end, order_units, lead_days, week_end - 6 - lead_days AS order_by,
       order_by <= (SELECT day FROM origin) AS too_late
FROM needs LEFT JOIN leads USING (customer)
WHERE order_units > 0
