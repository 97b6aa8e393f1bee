-- uses: screened_feed_rows
WITH merged AS (
    SELECT week_end FROM screened_feed_rows WHERE customer IS NOT NULL AND sku IS NOT NULL AND NOT bad_date
)
SELECT unnest(['sku', 'units', 'customer']) AS column_name, 0::BIGINT AS null_count, count(*) AS row_count
FROM merged
UNION ALL
SELECT unnest(['week_end', 'fw', 'month', 'quarter', 'year']), count(*) - count(week_end), count(*) FROM merged
