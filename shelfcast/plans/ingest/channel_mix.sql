-- uses: accepted_feed_rows
SELECT *, CASE WHEN retail_units + direct_units > 0 THEN direct_units / (retail_units + direct_units) END
              AS direct_share
FROM (
    SELECT customer, year, month, count(*) AS row_count,
           round(coalesce(sum(first_number), 0), 6) AS retail_units,
           round(coalesce(sum(second_number), 0), 6) AS direct_units
    FROM accepted_feed_rows
    WHERE layout = 'two_channel' AND week_end IS NOT NULL
    GROUP BY ALL
)
