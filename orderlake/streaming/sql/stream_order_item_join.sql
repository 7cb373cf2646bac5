-- uses: usable_order_messages, parsed_item_messages
SELECT o."partition" AS order_partition, o."offset" AS order_offset,
       i."partition" AS item_partition, i."offset" AS item_offset,
       o.order_id, o.customer_id, i.item_sequence, i.product_id, i.price
FROM (FROM usable_order_messages WHERE order_status = 'created') o
LEFT JOIN (FROM parsed_item_messages WHERE reason IS NULL) i
       ON i.order_id = o.order_id
      AND i.kafka_timestamp BETWEEN o.kafka_timestamp - INTERVAL 1 HOUR AND o.kafka_timestamp + INTERVAL 1 HOUR
