-- uses: usable_order_messages
WITH arrivals AS (
    SELECT "partition", "offset", max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS reached
    FROM order_messages
)
SELECT * EXCLUDE ("partition", "offset", reached),
       CASE WHEN reached < TIMESTAMP '2025-07-01' THEN 1 WHEN reached < TIMESTAMP '2025-09-30' THEN 2 ELSE 3 END
           AS refresh_no
FROM usable_order_messages
JOIN arrivals USING ("partition", "offset")
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
