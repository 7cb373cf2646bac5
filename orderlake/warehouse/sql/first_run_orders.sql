-- The order fact as built from the messages stamped before July 2025.
-- uses: silver_rebuild_as_of, order_totals
SELECT * EXCLUDE (kafka_timestamp) FROM silver_rebuild_as_of LEFT JOIN order_totals USING (order_id)
