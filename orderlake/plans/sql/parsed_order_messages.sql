-- Every order message with its fields, and the reason why it is unusable, if it is.
WITH objects AS (
    SELECT "partition", "offset", "timestamp" AS kafka_timestamp, decode(key) AS message_key,
           decode(value) AS raw_payload,
           CASE WHEN regexp_matches(raw_payload, '^\s*\{') THEN try_cast(raw_payload AS JSON) END AS payload
    FROM order_messages
), tokens AS (
    SELECT * EXCLUDE (payload),
           payload IS NOT NULL AS readable,
           payload -> 'order_id' AS order_id,
           payload -> 'customer_id' AS customer_id,
           payload -> 'order_status' AS order_status,
           payload ->> 'order_purchase_timestamp' AS order_purchase_timestamp,
           payload ->> 'order_approved_at' AS order_approved_at,
           payload ->> 'order_delivered_carrier_date' AS order_delivered_carrier_date,
           payload ->> 'order_delivered_customer_date' AS order_delivered_customer_date,
           payload ->> 'order_estimated_delivery_date' AS order_estimated_delivery_date
    FROM objects
), fields AS (
    SELECT "partition", "offset", kafka_timestamp, message_key, raw_payload, readable,
           nullif(order_id::VARCHAR, 'NaN') ->> '$' AS order_id,
           nullif(customer_id::VARCHAR, 'NaN') ->> '$' AS customer_id,
           nullif(nullif(order_status::VARCHAR, 'NaN') ->> '$', '') AS order_status,
           try_cast(regexp_extract(COLUMNS('^order_.*_(?:timestamp|at|date)$'),
                                   '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?) *$', 1)
                    AS TIMESTAMP) AS '\0'
    FROM tokens
)
SELECT *,
       CASE WHEN coalesce(raw_payload, '') = '' THEN 'empty'
            WHEN NOT readable THEN 'malformed'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN customer_id IS NULL THEN 'no_customer_id'
       END AS reason
FROM fields
