-- uses: replayed_orders, order_totals, loaded_customers
WITH newest AS (
    SELECT order_id, customer_id, order_status, COLUMNS('^(.*)_read$') AS '\1'
    FROM replayed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY replay_position DESC) = 1
)
SELECT *
FROM newest
LEFT JOIN order_totals USING (order_id)
WHERE length(order_id) <= 50
  AND coalesce(length(order_status), 0) <= 20
  AND customer_id IN (SELECT customer_id FROM loaded_customers)
