-- uses: gold_fact_orders, loaded_customers
SELECT order_id, customer_id, total_amount,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            WHEN order_status NOT IN ('created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered',
                                      'canceled', 'unavailable') THEN 'bad_status'
            WHEN length(order_id) > 50 OR length(customer_id) > 50 THEN 'too_long'
            WHEN customer_state IS NULL THEN 'no_customer'
            ELSE 'published'
       END AS outcome
FROM gold_fact_orders
LEFT JOIN loaded_customers USING (customer_id)
