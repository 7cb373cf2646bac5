SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS customer_zip_code, customer_city, customer_state
FROM (SELECT nullif(COLUMNS(*), '') AS '\0' FROM raw_customers)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) = 1
