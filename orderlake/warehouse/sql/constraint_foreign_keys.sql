-- uses: gold_fact_orders, gold_dim_customer, gold_dim_product, gold_dim_seller
SELECT table_name, column_name, missing_value, count(*) AS row_count, enforced
FROM (
    SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, customer_id AS missing_value, true AS enforced
    FROM gold_fact_orders ANTI JOIN gold_dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_order_items', 'order_id', order_id, true
    FROM gold_fact_order_items ANTI JOIN gold_fact_orders USING (order_id)
    UNION ALL
    SELECT 'fact_order_items', 'product_id', product_id, false
    FROM gold_fact_order_items ANTI JOIN gold_dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_order_items', 'seller_id', seller_id, false
    FROM gold_fact_order_items ANTI JOIN gold_dim_seller USING (seller_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
