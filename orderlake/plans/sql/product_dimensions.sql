-- The product dimension of the old and of the new export.
WITH cells AS (
    SELECT nullif(COLUMNS(*), '') AS '\0'
    FROM (SELECT 'old' AS export, * FROM raw_products UNION ALL SELECT 'new', * FROM raw_products_next)
), typed AS (
    SELECT export, product_id, product_category_name,
           (SELECT min(nullif(c.product_category_name_english, ''))
            FROM raw_categories c
            WHERE c.product_category_name = cells.product_category_name) AS product_category_name_english,
           try_cast(regexp_extract(COLUMNS('^.*_(?:g|cm)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE) AS '\0'
    FROM cells
    WHERE product_id IS NOT NULL
)
SELECT *
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY export, product_id
    ORDER BY product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) = 1
