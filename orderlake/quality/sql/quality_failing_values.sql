-- uses: export_cells
WITH counts AS (
    SELECT table_name, column_name, nullif(text_value, '') AS failing_value, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
    FROM export_cells
    GROUP BY 1, 2, 3
), checks(table_name, check_name, column_name) AS (
    VALUES ('raw_orders', 'not_null', 'order_id'),
           ('raw_orders', 'not_null', 'customer_id'),
           ('raw_orders', 'not_null', 'order_purchase_timestamp'),
           ('raw_orders', 'unique', 'order_id'),
           ('raw_orders', 'in_set', 'order_status'),
           ('raw_customers', 'not_null', 'customer_id'),
           ('raw_customers', 'not_null', 'customer_state'),
           ('raw_customers', 'unique', 'customer_id')
)
SELECT table_name, check_name, column_name, failing_value, row_count, row_share
FROM checks
JOIN counts USING (table_name, column_name)
WHERE CASE check_name
    WHEN 'not_null' THEN failing_value IS NULL
    WHEN 'unique' THEN failing_value IS NOT NULL AND row_count > 1
    ELSE failing_value NOT IN ('created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'canceled',
                               'unavailable')
END
