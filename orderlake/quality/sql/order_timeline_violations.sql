-- uses: silver_orders
WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS step_no, unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS step_time
    FROM silver_orders
)
SELECT order_id, a.step AS earlier_step, b.step AS later_step,
       a.step_time AS earlier_step_time, b.step_time AS later_step_time
FROM steps a
JOIN steps b USING (order_id)
WHERE a.step_no < b.step_no AND b.step_time < a.step_time
