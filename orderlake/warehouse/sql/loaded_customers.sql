-- The customers that fit the warehouse.
-- uses: gold_dim_customer
SELECT *
FROM gold_dim_customer
WHERE (length(customer_id) > 50 OR length(customer_unique_id) > 50 OR length(customer_zip_code) > 10
       OR length(customer_city) > 100 OR length(customer_state) > 5) IS NOT TRUE
