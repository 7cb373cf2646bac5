-- uses: usable_order_messages, silver_orders
WITH stages (order_status, stage) AS (
    VALUES ('created', 1), ('approved', 2), ('processing', 3), ('invoiced', 4), ('shipped', 5),
           ('delivered', 6), ('canceled', 6), ('unavailable', 6)
), furthest AS (
    SELECT *
    FROM usable_order_messages
    JOIN stages USING (order_status)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY stage DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC
    ) = 1
)
SELECT s.order_id, s.order_status AS current_status, s.kafka_timestamp AS current_sent_at,
       f.order_status AS furthest_status, f.kafka_timestamp AS furthest_sent_at
FROM silver_orders s
JOIN stages ON stages.order_status = s.order_status
JOIN furthest f ON f.order_id = s.order_id AND f.stage > stages.stage
