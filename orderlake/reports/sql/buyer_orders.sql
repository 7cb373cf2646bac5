-- The orders that have a purchase time and a known buyer.
-- uses: gold_fact_orders, gold_dim_customer
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
FROM gold_fact_orders
JOIN gold_dim_customer USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
