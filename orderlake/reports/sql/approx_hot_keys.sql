SELECT source_column, key_value, count(*) AS rows_estimate,
       (sum(count(*)) OVER (PARTITION BY source_column))::BIGINT AS total_rows
FROM (
    SELECT 'order_messages.key' AS source_column, decode(key) AS key_value FROM order_messages
    UNION ALL SELECT 'raw_orders.customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items.seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items.product_id', product_id FROM raw_order_items
)
WHERE key_value <> ''
GROUP BY source_column, key_value
QUALIFY rows_estimate * 100 >= total_rows
