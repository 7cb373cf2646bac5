SELECT date_trunc('month', "timestamp")::DATE AS month,
       count(*) AS row_count,
       count(DISTINCT key) AS distinct_keys,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM order_messages
GROUP BY ALL
