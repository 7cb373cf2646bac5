SELECT nullif(COLUMNS(*), '') AS '\0'
FROM (
    SELECT 'raw_orders', * FROM raw_orders
    UNION ALL SELECT 'raw_order_items', *, NULL, NULL FROM raw_order_items
    UNION ALL SELECT 'raw_customers', *, NULL, NULL, NULL FROM raw_customers
    UNION ALL SELECT 'raw_products', *, NULL, NULL FROM raw_products_next
    UNION ALL SELECT 'raw_sellers', *, NULL, NULL, NULL, NULL FROM raw_sellers
    UNION ALL SELECT 'raw_categories', *, NULL, NULL, NULL, NULL, NULL, NULL FROM raw_categories
) AS landed(export_name, cell_1, cell_2, cell_3, cell_4, cell_5, cell_6, cell_7, cell_8)
