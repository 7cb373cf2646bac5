-- uses: parsed_order_messages
WITH marked AS (
    SELECT *, kafka_timestamp = max(kafka_timestamp) OVER (PARTITION BY order_id) AS is_newest
    FROM parsed_order_messages
    WHERE reason IS NULL
)
SELECT order_id, count(*) AS messages, count(*) - count(DISTINCT raw_payload) AS resends,
       count(DISTINCT customer_id) AS customer_ids, count(DISTINCT "partition") AS partitions,
       count(DISTINCT coalesce(order_status, '')) FILTER (is_newest) AS newest_statuses
FROM marked
GROUP BY order_id
HAVING resends > 0 OR greatest(customer_ids, partitions, newest_statuses) > 1
