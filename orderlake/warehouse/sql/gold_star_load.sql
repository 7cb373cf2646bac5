-- uses: loaded_customers, loaded_sellers, loaded_orders, gold_dim_product, gold_dim_date
SELECT table_name, load_order, rows_built, rows_built - rows_loaded AS rows_refused, rows_loaded, amount_loaded
FROM (
    SELECT 'dim_customer' AS table_name, 1 AS load_order, (SELECT count(*) FROM gold_dim_customer) AS rows_built,
           count(*) AS rows_loaded, NULL::DOUBLE AS amount_loaded
    FROM loaded_customers
    UNION ALL
    SELECT 'dim_product', 2, (SELECT count(*) FROM gold_dim_product), count(*), NULL
    FROM gold_dim_product
    WHERE (length(product_id) > 50 OR length(product_category_name) > 100
           OR length(product_category_name_english) > 100) IS NOT TRUE
    UNION ALL
    SELECT 'dim_seller', 3, (SELECT count(*) FROM gold_dim_seller), count(*), NULL FROM loaded_sellers
    UNION ALL
    SELECT 'dim_date', 4, count(*), count(*), NULL FROM gold_dim_date
    UNION ALL
    SELECT 'fact_orders', 5, (SELECT count(*) FROM gold_fact_orders), count(*),
           sum(total_amount::DECIMAL(18, 4))::DOUBLE
    FROM loaded_orders
    UNION ALL
    SELECT 'fact_order_items', 6, (SELECT count(*) FROM gold_fact_order_items), count(*),
           sum(price::DECIMAL(18, 4))::DOUBLE
    FROM gold_fact_order_items
    WHERE (length(product_id) > 50 OR length(seller_id) > 50) IS NOT TRUE
      AND (order_id IS NULL OR order_id IN (SELECT order_id FROM loaded_orders))
)
