-- uses: usable_order_messages
SELECT * EXCLUDE ("partition", "offset")
FROM usable_order_messages
WHERE kafka_timestamp < TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
