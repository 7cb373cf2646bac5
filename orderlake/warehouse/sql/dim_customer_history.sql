-- uses: customer_states
WITH starts AS (
    SELECT *, [customer_unique_id, customer_zip_code, customer_city, customer_state] AS attributes
    FROM customer_states
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY customer_id ORDER BY extract_date NULLS FIRST)
)
SELECT customer_id, (row_number() OVER by_day)::INTEGER AS version_no, customer_unique_id, customer_zip_code,
       customer_city, customer_state, extract_date AS valid_from, lead(extract_date) OVER by_day AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY extract_date NULLS FIRST)
