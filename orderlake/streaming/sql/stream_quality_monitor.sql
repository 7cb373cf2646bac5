-- uses: parsed_order_messages
WITH marked AS (
    SELECT kafka_timestamp::DATE AS message_date, reason IS NOT NULL AS dropped,
           NOT dropped AND order_status NOT IN ('created', 'approved', 'processing', 'invoiced', 'shipped',
                                                'delivered', 'canceled', 'unavailable') AS odd_status,
           NOT dropped AND order_purchase_timestamp IS NULL AS timeless,
           NOT dropped AND message_key IS DISTINCT FROM order_id AS other_key
    FROM parsed_order_messages
)
SELECT message_date, count(*) AS messages, count(*) FILTER (dropped) AS unusable,
       count(*) FILTER (odd_status) AS bad_status, count(*) FILTER (timeless) AS no_purchase_time,
       count(*) FILTER (other_key) AS key_mismatch,
       count(*) FILTER (dropped OR odd_status OR timeless OR other_key) AS faulty,
       faulty * 20 > messages AS alarm
FROM marked
GROUP BY message_date
