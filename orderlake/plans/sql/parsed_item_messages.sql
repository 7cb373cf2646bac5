-- Every item message with its typed line, and the reason why it is unusable, if it is.
WITH objects AS (
    SELECT "partition", "offset", "timestamp" AS kafka_timestamp, decode(key) AS message_key,
           decode(value) AS raw_payload,
           CASE WHEN regexp_matches(raw_payload, '^\s*\{') THEN try_cast(raw_payload AS JSON) END AS payload,
           payload ->> 'price' AS price,
           payload ->> 'freight_value' AS freight_value
    FROM item_messages
), fields AS (
    SELECT * EXCLUDE (price, freight_value),
           nullif((payload -> 'order_id')::VARCHAR, 'NaN') ->> '$' AS order_id,
           nullif((payload -> 'product_id')::VARCHAR, 'NaN') ->> '$' AS product_id,
           nullif((payload -> 'seller_id')::VARCHAR, 'NaN') ->> '$' AS seller_id,
           try_cast(regexp_extract(payload ->> 'order_item_id', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS item_sequence,
           try_cast(regexp_extract(COLUMNS(['price', 'freight_value']),
                                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\0'
    FROM objects
)
SELECT *,
       CASE WHEN coalesce(raw_payload, '') = '' THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN item_sequence IS NULL THEN 'no_line_number'
       END AS reason
FROM fields
