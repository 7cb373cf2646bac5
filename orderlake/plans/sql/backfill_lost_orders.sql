-- uses: silver_orders, replayed_orders
SELECT * EXCLUDE (kafka_timestamp, layer), 0::BIGINT AS messages_backfilled FROM silver_orders
UNION ALL
SELECT order_id, customer_id, order_status, COLUMNS('^.*_read$'), count(*) OVER (PARTITION BY order_id)
FROM replayed_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY replay_position DESC) = 1
