-- The orders that fit the warehouse and find their customer there.
-- uses: gold_fact_orders, loaded_customers
SELECT *
FROM gold_fact_orders
WHERE (length(order_id) > 50 OR length(order_status) > 20) IS NOT TRUE
  AND customer_id IN (SELECT customer_id FROM loaded_customers)
