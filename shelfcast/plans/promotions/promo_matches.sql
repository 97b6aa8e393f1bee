-- Each master row with each promotion that covers it.
-- uses: promo_calendar_load
SELECT m.*, p.* EXCLUDE (sku), promo_seq = max(promo_seq) OVER (PARTITION BY row_seq) AS wins
FROM master_history m
JOIN promo_calendar_load p ON p.sku = m.sku AND m.week_end BETWEEN p.start_date AND p.end_date
