-- uses: stream_item_ingest, gold_dim_product
SELECT kafka_timestamp::DATE AS message_date, product_category_name_english AS category, count(*) AS line_count,
       coalesce(sum(price::DECIMAL(18, 4)), 0)::DOUBLE AS revenue,
       coalesce(sum(freight_value::DECIMAL(18, 4)), 0)::DOUBLE AS freight
FROM stream_item_ingest
LEFT JOIN gold_dim_product USING (product_id)
GROUP BY ALL
