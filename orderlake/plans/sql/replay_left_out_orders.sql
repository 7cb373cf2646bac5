-- uses: exported_order_times
SELECT COLUMNS(lambda name: NOT ends_with(name, '_read'))
FROM exported_order_times
WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp_read IS NULL
