-- uses: promo_calendar_load
SELECT a.promo_seq AS earlier_seq, b.promo_seq AS later_seq, a.sku,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       a.discount AS earlier_discount, b.discount AS later_discount,
       a.discount IS NOT NULL AND (b.discount IS NULL OR a.discount - b.discount > 1e-9) AS hides_deeper
FROM promo_calendar_load a
JOIN promo_calendar_load b
  ON a.sku = b.sku AND a.promo_seq < b.promo_seq AND a.start_date <= b.end_date AND b.start_date <= a.end_date
WHERE a.status = 'usable' AND b.status = 'usable'
