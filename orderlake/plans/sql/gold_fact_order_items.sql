-- uses: exported_items
SELECT order_id, product_id, seller_id,
       try_cast(regexp_extract(order_item_id, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS item_sequence,
       try_cast(regexp_extract(COLUMNS(['price', 'freight_value']),
                               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\0'
FROM exported_items
