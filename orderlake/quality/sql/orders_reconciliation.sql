-- uses: silver_orders, exported_order_times
SELECT order_id,
       CASE WHEN count(s.layer) = 0 THEN 'export_only' WHEN count(e.order_id) = 0 THEN 'stream_only' ELSE 'differs'
       END AS verdict,
       count(e.order_id) AS export_rows,
       any_value(s.order_status) AS stream_status
FROM silver_orders s
FULL JOIN (FROM exported_order_times WHERE order_id IS NOT NULL) e USING (order_id)
GROUP BY order_id
HAVING NOT bool_or(
    (s.customer_id = e.customer_id) IS TRUE
    AND s.order_status IS NOT DISTINCT FROM e.order_status
    AND s.order_purchase_timestamp IS NOT DISTINCT FROM order_purchase_timestamp_read
    AND s.order_approved_at IS NOT DISTINCT FROM order_approved_at_read
    AND s.order_delivered_carrier_date IS NOT DISTINCT FROM order_delivered_carrier_date_read
    AND s.order_delivered_customer_date IS NOT DISTINCT FROM order_delivered_customer_date_read
    AND s.order_estimated_delivery_date IS NOT DISTINCT FROM order_estimated_delivery_date_read
)
