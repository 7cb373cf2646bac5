-- The item export with empty cells as null.
SELECT nullif(COLUMNS(*), '') AS '\0' FROM raw_order_items
