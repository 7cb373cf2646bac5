-- uses: gold_fact_order_items, silver_orders, gold_dim_customer, gold_dim_product, gold_dim_seller
SELECT seller_state, customer_state, count(*) AS line_count, count(DISTINCT order_id) AS orders,
       sum(freight_value::DECIMAL(18, 4))::DOUBLE AS freight,
       sum(product_weight_g) FILTER (product_weight_g > 0) / 1000 AS kilograms,
       (sum(freight_value::DECIMAL(18, 4)) FILTER (product_weight_g > 0))::DOUBLE / kilograms AS freight_per_kg
FROM gold_fact_order_items
JOIN silver_orders USING (order_id)
LEFT JOIN gold_dim_customer USING (customer_id)
LEFT JOIN gold_dim_seller USING (seller_id)
LEFT JOIN gold_dim_product USING (product_id)
WHERE freight_value IS NOT NULL
GROUP BY seller_state, customer_state
