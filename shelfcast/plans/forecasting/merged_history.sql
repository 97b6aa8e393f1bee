-- The master after the feeds were merged in, as the forecast sees it.
-- uses: master_upsert, promo_calendar_load
SELECT customer, sku, week_end, units, 0 AS row_seq, max(week_end) OVER () AS origin, false AS follows_plan,
       (EXISTS (FROM promo_calendar_load p WHERE p.sku = m.sku AND week_end BETWEEN start_date AND end_date))::INT
           AS promo
FROM master_upsert m
