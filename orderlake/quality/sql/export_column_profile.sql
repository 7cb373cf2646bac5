-- uses: export_cells
WITH declared AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_customers', 'raw_products', 'raw_sellers',
                         'raw_categories')
), counts AS (
    SELECT table_name, column_name, nullif(text_value, '') AS cell, count(*) AS frequency
    FROM export_cells
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(frequency), 0)::BIGINT AS row_count,
       coalesce(sum(frequency) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       min(length(cell))::INTEGER AS min_length,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY frequency DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(frequency) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared
LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
