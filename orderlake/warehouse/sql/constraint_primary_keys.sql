WITH keyed AS (
    SELECT 'raw_orders' AS table_name, order_id AS first_key, NULL AS second_key, [*COLUMNS(*)] AS cells
    FROM raw_orders
    UNION ALL SELECT 'raw_customers', customer_id, NULL, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id, NULL, [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, [*COLUMNS(*)] FROM raw_order_items
)
SELECT table_name, nullif(first_key, '') AS key_value, nullif(second_key, '') AS second_key_value,
       CASE WHEN key_value IS NULL OR table_name = 'raw_order_items' AND second_key_value IS NULL THEN 'null_key'
            WHEN count(*) > 1 THEN 'repeated_key'
       END AS problem,
       count(*) AS row_count,
       count(DISTINCT [coalesce(cell, '') FOR cell IN cells]) AS distinct_rows
FROM keyed
GROUP BY 1, 2, 3
HAVING problem IS NOT NULL
