-- uses: accepted_feed_rows
SELECT customer, count(*) AS row_count,
       2 * count(*) - count(first_number) - count(second_number) AS zeroed_cells,
       count(*) FILTER (net < 0) AS negative_rows,
       coalesce(sum(-net) FILTER (net < 0), 0) AS returned_units,
       coalesce(sum(net) FILTER (net > 0), 0) AS positive_units,
       coalesce(sum(net - trunc(net)) FILTER (net > 0), 0) AS truncated_units,
       sum(units)::BIGINT AS master_units
FROM accepted_feed_rows
GROUP BY customer
