-- uses: silver_orders
SELECT * EXCLUDE (layer)
FROM silver_orders
JOIN (SELECT order_id, min(kafka_timestamp) AS first_seen, count(*) AS messages FROM usable_order_messages GROUP BY ALL)
    USING (order_id)
