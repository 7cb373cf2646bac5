WITH stepped AS (
    SELECT *, coalesce("offset" - lag("offset") OVER (PARTITION BY table_name, "partition" ORDER BY "offset") - 1, 0) AS gap
    FROM (SELECT 'order_messages' AS table_name, * FROM order_messages
          UNION ALL
          SELECT 'item_messages', * FROM item_messages)
)
SELECT table_name, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(*) - count(key) AS null_keys, count(*) - count(value) AS null_values
FROM stepped
GROUP BY ALL
