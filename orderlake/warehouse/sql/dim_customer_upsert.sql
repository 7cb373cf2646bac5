-- uses: customer_states
SELECT * RENAME (extract_date AS last_extract_date)
FROM customer_states
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC NULLS LAST) = 1
