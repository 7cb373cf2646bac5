SELECT seller_id, seller_zip_code_prefix AS seller_zip_code, seller_city, seller_state
FROM (SELECT nullif(COLUMNS(*), '') AS '\0' FROM raw_sellers)
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1
