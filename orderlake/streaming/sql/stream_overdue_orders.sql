-- uses: usable_order_messages
WITH spans AS (
    SELECT order_id, min(kafka_timestamp) AS first_seen, first_seen + INTERVAL 21 DAY AS deadline,
           min(kafka_timestamp) FILTER (order_status IN ('delivered', 'canceled', 'unavailable')) AS closed_at
    FROM usable_order_messages
    GROUP BY order_id
)
SELECT order_id, first_seen, deadline, order_status AS status_at_deadline, closed_at
FROM spans
JOIN usable_order_messages USING (order_id)
WHERE deadline < (SELECT max(kafka_timestamp) FROM usable_order_messages)
  AND (closed_at IS NULL OR closed_at > deadline)
  AND kafka_timestamp <= deadline
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
