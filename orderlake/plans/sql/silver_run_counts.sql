-- uses: parsed_order_messages
SELECT count(*) AS messages_read,
       count(*) FILTER (reason IN ('empty', 'malformed')) AS unreadable,
       count(*) FILTER (reason = 'no_order_id') AS missing_order_id,
       count(*) FILTER (reason = 'no_customer_id') AS missing_customer_id,
       count(*) FILTER (reason IS NULL) - count(DISTINCT order_id) FILTER (reason IS NULL) AS duplicates_removed,
       count(DISTINCT order_id) FILTER (reason IS NULL) AS orders_written
FROM parsed_order_messages
