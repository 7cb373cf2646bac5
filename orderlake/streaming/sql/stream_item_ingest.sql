-- uses: parsed_item_messages
SELECT order_id, product_id, seller_id, item_sequence, price, freight_value, kafka_timestamp
FROM parsed_item_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_sequence ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC
) = 1
