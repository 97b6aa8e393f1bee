-- Every distinct date or number cell of the feeds and the calendar, with what it spells.
WITH cells AS (
    SELECT unnest([week_end, retail_units, direct_units]) AS cell FROM feed_two_channel
    UNION SELECT unnest([week_end, net_units]) FROM feed_week_end
    UNION SELECT unnest([week_start, net_units]) FROM feed_week_start
    UNION SELECT unnest([start_date, end_date, map_price, promo_price, super_promo_price]) FROM promo_calendar
)
SELECT cell,
       CASE
           WHEN text LIKE '0000-%' OR text LIKE '%/0000' THEN NULL
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               THEN try_strptime(text[:10], '%Y-%m-%d')::DATE
           WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE
       END AS as_date,
       CASE
           WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND abs(try_cast(text AS DOUBLE)) < 1e15 THEN try_cast(text AS DOUBLE)
       END AS as_number
FROM (SELECT cell, trim(cell, ' ') AS text FROM cells)
