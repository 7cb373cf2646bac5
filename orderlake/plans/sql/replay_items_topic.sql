-- uses: replayed_orders, exported_items
SELECT 'shop.order_items' AS topic, i.order_id AS message_key, i.*, 'shop_replay' AS source
FROM exported_items i
JOIN replayed_orders o ON o.order_id = i.order_id
