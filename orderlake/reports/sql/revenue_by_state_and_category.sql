-- uses: gold_fact_order_items, silver_orders, gold_dim_customer, gold_dim_product
SELECT ['state_category', 'state', 'category', 'total'][1 + grouping(customer_state, product_category_name_english)]
           AS level,
       customer_state, product_category_name_english AS category, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, coalesce(sum(price::DECIMAL(18, 4)), 0)::DOUBLE AS revenue
FROM gold_fact_order_items
JOIN silver_orders USING (order_id)
LEFT JOIN gold_dim_customer USING (customer_id)
LEFT JOIN gold_dim_product USING (product_id)
GROUP BY CUBE (customer_state, product_category_name_english)
HAVING count(*) > 0
