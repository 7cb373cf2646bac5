-- uses: replayed_orders
SELECT replay_position, 'shop.orders' AS topic, order_id AS message_key, order_id, customer_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, 'shop_replay' AS source
FROM replayed_orders
