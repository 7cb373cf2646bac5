-- uses: silver_orders, order_totals
SELECT * EXCLUDE (kafka_timestamp, layer) FROM silver_orders LEFT JOIN order_totals USING (order_id)
