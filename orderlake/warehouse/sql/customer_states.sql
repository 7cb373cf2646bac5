-- Each account as first registered, with a null date, and on each day on which it was extracted.
-- uses: gold_dim_customer
SELECT *, NULL::DATE AS extract_date FROM gold_dim_customer
UNION ALL
SELECT *
FROM (SELECT nullif(COLUMNS('^customer_.*'), '') AS '\0', extract_date FROM raw_customer_deltas)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, extract_date
    ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) = 1
