-- uses: usable_order_messages
SELECT date_trunc('hour', kafka_timestamp) AS hour_start, order_status,
       count(*) AS messages, count(DISTINCT order_id) AS orders
FROM usable_order_messages
GROUP BY ALL
