SELECT row_seq, customer, sku, week_end, units,
       (lag(units, 1) OVER series)::DOUBLE AS lag_1,
       (lag(units, 2) OVER series)::DOUBLE AS lag_2,
       (lag(units, 3) OVER series)::DOUBLE AS lag_3,
       (lag(units, 4) OVER series)::DOUBLE AS lag_4,
       (lag(units, 6) OVER series)::DOUBLE AS lag_6,
       (lag(units, 12) OVER series)::DOUBLE AS lag_12,
       CASE WHEN lag_2 IS NOT NULL THEN avg(units) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) END
           AS rolling_2,
       CASE WHEN lag_3 IS NOT NULL THEN avg(units) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END
           AS rolling_3,
       CASE WHEN lag_4 IS NOT NULL THEN avg(units) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END
           AS rolling_4,
       CASE WHEN lag_6 IS NOT NULL THEN avg(units) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END
           AS rolling_6,
       CASE WHEN lag_12 IS NOT NULL THEN avg(units) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END
           AS rolling_12
FROM master_history
WINDOW series AS (PARTITION BY customer, sku ORDER BY week_end NULLS LAST, row_seq)
