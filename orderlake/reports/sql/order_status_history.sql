-- uses: usable_order_messages
WITH numbered AS (
    SELECT order_id, order_status, kafka_timestamp,
           row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, "partition", "offset") AS place,
           place - row_number() OVER (PARTITION BY order_id, order_status
                                      ORDER BY kafka_timestamp, "partition", "offset") AS run
    FROM usable_order_messages
), periods AS (
    SELECT order_id, order_status, min(place) AS first_place, min(kafka_timestamp) AS started_at, count(*) AS messages
    FROM numbered
    GROUP BY order_id, order_status, run
)
SELECT order_id, (row_number() OVER in_order)::INTEGER AS period_no, order_status, started_at,
       lead(started_at) OVER in_order AS ended_at, lead(order_status) OVER in_order AS next_status, messages
FROM periods
WINDOW in_order AS (PARTITION BY order_id ORDER BY first_place)
