-- uses: parsed_order_messages, exported_orders, silver_orders, loaded_orders
WITH sent AS (
    SELECT coalesce(order_id, nullif(message_key, '')) AS id, count(*) AS messages
    FROM parsed_order_messages
    GROUP BY id
), exported AS (
    SELECT order_id AS id, count(*) AS export_rows FROM exported_orders GROUP BY id
)
SELECT id AS order_id, s.customer_id, s.order_status,
       coalesce(export_rows, 0) AS export_rows, coalesce(messages, 0) AS messages,
       CASE WHEN sent.messages IS NULL THEN 'never_sent'
            WHEN s.order_id IS NULL THEN 'no_usable_message'
            WHEN length(id) > 50 OR length(s.customer_id) > 50 OR length(s.order_status) > 20 THEN 'too_long'
            ELSE 'no_customer'
       END AS reason
FROM sent
FULL JOIN exported USING (id)
LEFT JOIN silver_orders s ON s.order_id = id
WHERE id IS NOT NULL AND id NOT IN (SELECT order_id FROM loaded_orders)
