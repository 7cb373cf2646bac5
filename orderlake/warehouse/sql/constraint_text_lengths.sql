-- uses: gold_fact_orders, gold_dim_customer, gold_dim_product, gold_dim_seller
WITH texts AS (
    SELECT 'dim_customer' AS table_name, * FROM gold_dim_customer
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, COLUMNS('_id$|_name') FROM gold_dim_product
    UNION ALL BY NAME SELECT 'dim_seller' AS table_name, * FROM gold_dim_seller
    UNION ALL BY NAME SELECT 'fact_orders' AS table_name, order_id, customer_id, order_status FROM gold_fact_orders
    UNION ALL BY NAME SELECT 'fact_order_items' AS table_name, COLUMNS('_id$') FROM gold_fact_order_items
), measured AS (
    SELECT *,
           CASE WHEN ends_with(column_name, '_id') THEN 50
                WHEN ends_with(column_name, '_zip_code') THEN 10
                WHEN ends_with(column_name, '_state') THEN 5
                WHEN column_name = 'order_status' THEN 20
                ELSE 100
           END AS max_length,
           length(text_value)::INTEGER AS actual_length
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text_value)
)
SELECT table_name, column_name, text_value, max_length, actual_length, count(*) AS row_count
FROM measured
WHERE actual_length > max_length
GROUP BY ALL
