-- uses: order_totals, stream_item_ingest
WITH topic AS (
    SELECT order_id, count(*) AS line_count, sum(price::DECIMAL(18, 4))::DOUBLE AS amount
    FROM stream_item_ingest
    GROUP BY order_id
), sides AS (
    SELECT order_id, coalesce(total_items, 0)::BIGINT AS export_lines, coalesce(line_count, 0) AS topic_lines,
           coalesce(total_amount, 0) AS export_amount, coalesce(amount, 0) AS topic_amount
    FROM order_totals
    FULL JOIN topic USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT order_id,
       CASE WHEN topic_lines = 0 THEN 'export_only'
            WHEN export_lines = 0 THEN 'topic_only'
            WHEN export_lines <> topic_lines THEN 'line_count'
            WHEN abs(export_amount - topic_amount) > 0.005 THEN 'amount'
       END AS verdict,
       * EXCLUDE (order_id)
FROM sides
WHERE verdict IS NOT NULL
