SELECT customer, sku, count(*) AS row_count, count(*) - count(week_end) AS undated_rows,
       sum(units)::BIGINT AS total_units, avg((units = 0)::INT) AS zero_share,
       min(week_end) AS first_week_end, max(week_end) AS last_week_end,
       (((SELECT max(week_end) FROM master_history) - max(week_end)) // 7)::INT AS weeks_stale,
       count(week_end) >= 13 AS long_enough
FROM master_history
GROUP BY customer, sku
