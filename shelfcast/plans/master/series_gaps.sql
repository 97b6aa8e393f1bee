-- uses: dated_history
SELECT *, ((first_after - last_before) // 7 - 1)::INT AS missing_weeks
FROM (
    SELECT customer, sku, week_end AS last_before,
           lead(week_end) OVER (PARTITION BY customer, sku ORDER BY week_end) AS first_after
    FROM dated_history
)
WHERE first_after - last_before >= 14
