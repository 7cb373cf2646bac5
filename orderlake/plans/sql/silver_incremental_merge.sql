-- uses: usable_order_messages, message_loads
SELECT * EXCLUDE ("partition", "offset", load_no),
       CASE WHEN min(load_no) OVER (PARTITION BY order_id) = 2 THEN 'inserted'
            WHEN load_no = 2 THEN 'updated'
            ELSE 'kept'
       END AS merge_action
FROM usable_order_messages
JOIN message_loads USING ("partition", "offset")
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
