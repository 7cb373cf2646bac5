-- uses: silver_orders, customer_states
SELECT order_id, customer_id, if(first_extract_date IS NULL, 'waiting', 'released') AS outcome, first_extract_date,
       CASE WHEN first_extract_date < order_purchase_timestamp::DATE THEN 0
            ELSE first_extract_date - order_purchase_timestamp::DATE
       END::INTEGER AS days_waited
FROM silver_orders
ANTI JOIN gold_dim_customer USING (customer_id)
LEFT JOIN (SELECT customer_id, min(extract_date) AS first_extract_date FROM customer_states GROUP BY ALL)
    USING (customer_id)
