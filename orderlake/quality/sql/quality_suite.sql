-- uses: gold_fact_orders, gold_dim_customer
WITH findings(table_name, check_name, column_name, unexpected_rows) AS (
    SELECT 'fact_orders', 'not_null', 'order_id', count(*) - count(order_id) FROM gold_fact_orders
    UNION ALL
    SELECT 'fact_orders', 'not_null', 'customer_id', count(*) - count(customer_id) FROM gold_fact_orders
    UNION ALL
    SELECT 'fact_orders', 'not_null', 'order_purchase_timestamp', count(*) - count(order_purchase_timestamp)
    FROM gold_fact_orders
    UNION ALL
    SELECT 'fact_orders', 'unique', 'order_id', count(order_id)
    FROM (FROM gold_fact_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL
    SELECT 'fact_orders', 'in_set', 'order_status', count(*)
    FROM gold_fact_orders
    WHERE order_status NOT IN ('created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'canceled',
                               'unavailable')
    UNION ALL
    SELECT 'fact_orders', 'row_count', 'table', NULL
    UNION ALL
    SELECT 'dim_customer', 'not_null', 'customer_id', count(*) - count(customer_id) FROM gold_dim_customer
    UNION ALL
    SELECT 'dim_customer', 'not_null', 'customer_state', count(*) - count(customer_state) FROM gold_dim_customer
    UNION ALL
    SELECT 'dim_customer', 'unique', 'customer_id', count(customer_id)
    FROM (FROM gold_dim_customer QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL
    SELECT 'dim_customer', 'row_count', 'table', NULL
), sizes(table_name, rows_checked) AS (
    SELECT 'fact_orders', count(*) FROM gold_fact_orders
    UNION ALL
    SELECT 'dim_customer', count(*) FROM gold_dim_customer
)
SELECT table_name, check_name, column_name, rows_checked, unexpected_rows,
       coalesce(unexpected_rows = 0, rows_checked BETWEEN 90000 AND 110000) AS success
FROM findings
JOIN sizes USING (table_name)
