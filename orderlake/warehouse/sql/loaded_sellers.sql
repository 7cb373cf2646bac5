-- The sellers that fit the warehouse.
-- uses: gold_dim_seller
SELECT *
FROM gold_dim_seller
WHERE (length(seller_id) > 50 OR length(seller_zip_code) > 10 OR length(seller_city) > 100
       OR length(seller_state) > 5) IS NOT TRUE
