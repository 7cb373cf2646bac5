-- uses: export_cells
WITH targeted AS (
    SELECT *,
           CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'timestamp'
                WHEN column_name = 'order_item_id' THEN 'int'
                WHEN regexp_matches(column_name, '^price$|^freight_value$|_(g|cm)$') THEN 'double'
           END AS target_type,
           trim(text_value, ' ') AS bare
    FROM export_cells
    WHERE text_value <> ''
)
SELECT table_name, column_name, text_value, target_type, count(*) AS row_count
FROM targeted
WHERE NOT CASE target_type
    WHEN 'timestamp' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                          AND try_cast(bare AS TIMESTAMP) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS INTEGER) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND coalesce(isfinite(try_cast(bare AS DOUBLE)), false)
END
GROUP BY ALL
