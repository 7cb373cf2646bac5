WITH delays AS (
    SELECT "timestamp"::DATE AS message_date,
           epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset")) - epoch_us("timestamp") AS micros
    FROM order_messages
)
SELECT message_date, count(*) AS messages,
       count(*) FILTER (micros > 0) AS late_messages,
       count(*) FILTER (micros > 3600000000) AS late_over_hour,
       count(*) FILTER (micros > 86400000000) AS late_over_day,
       max(micros) // 1000000 AS max_late_seconds
FROM delays
GROUP BY ALL
