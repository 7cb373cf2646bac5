-- Every cell of the six exports as a row; an empty cell has empty text.
SELECT 'raw_orders' AS table_name, column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_orders) UNPIVOT (text_value FOR column_name IN (*))
UNION ALL
SELECT 'raw_order_items', column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_order_items) UNPIVOT (text_value FOR column_name IN (*))
UNION ALL
SELECT 'raw_customers', column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_customers) UNPIVOT (text_value FOR column_name IN (*))
UNION ALL
SELECT 'raw_products', column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_products) UNPIVOT (text_value FOR column_name IN (*))
UNION ALL
SELECT 'raw_sellers', column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_sellers) UNPIVOT (text_value FOR column_name IN (*))
UNION ALL
SELECT 'raw_categories', column_name, text_value
FROM (SELECT coalesce(COLUMNS(*), '') AS '\0' FROM raw_categories) UNPIVOT (text_value FOR column_name IN (*))
