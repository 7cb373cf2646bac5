-- uses: parsed_order_messages
WITH objects AS (
    SELECT date_trunc('month', kafka_timestamp)::DATE AS month, raw_payload,
           count(*) OVER (PARTITION BY date_trunc('month', kafka_timestamp)) AS total
    FROM parsed_order_messages
    WHERE readable
)
SELECT month, field_name, count(*) AS messages, count(*) / any_value(total) AS share,
       field_name IN ('order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                      'order_delivered_carrier_date', 'order_delivered_customer_date',
                      'order_estimated_delivery_date', 'ingestion_timestamp', 'source') AS expected
FROM (SELECT month, total, unnest(list_distinct(json_keys(raw_payload))) AS field_name FROM objects)
GROUP BY month, field_name
