-- uses: silver_orders
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       (DATE '2025-10-01' - order_purchase_timestamp::DATE)::INTEGER AS age_days,
       order_estimated_delivery_date::DATE < DATE '2025-10-01' AS overdue
FROM silver_orders
WHERE order_status IN ('created', 'approved', 'processing', 'invoiced', 'shipped')
