-- uses: usable_order_messages
SELECT * EXCLUDE ("partition", "offset"), 'silver' AS layer
FROM usable_order_messages
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
