-- uses: gold_fact_order_items, silver_orders, gold_dim_product
WITH sales AS (
    SELECT product_category_name, product_id, count(*) AS units,
           round(coalesce(sum(price::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue
    FROM gold_fact_order_items
    JOIN silver_orders USING (order_id)
    JOIN gold_dim_product USING (product_id)
    GROUP BY ALL
)
SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id))::INTEGER
           AS product_rank,
       product_id, units, revenue
FROM sales
QUALIFY product_rank <= 10
