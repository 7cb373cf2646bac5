-- Which of two loads each order message falls into: the second starts where its partition first reaches July 2025.
SELECT "partition", "offset",
       CASE WHEN max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") < TIMESTAMP '2025-07-01'
            THEN 1 ELSE 2
       END AS load_no
FROM order_messages
