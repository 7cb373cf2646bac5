-- The export rows that a replay publishes, with their positions.
-- uses: exported_order_times
SELECT row_number() OVER (
           ORDER BY order_purchase_timestamp_read, order_id, customer_id, order_status, order_purchase_timestamp,
                    order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                    order_estimated_delivery_date
       ) - 1 AS replay_position,
       *
FROM exported_order_times
WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp_read IS NOT NULL
