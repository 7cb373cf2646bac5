-- uses: loaded_customers, loaded_sellers, loaded_orders, product_dimensions, gold_dim_date
WITH lines AS (
    SELECT *
    FROM gold_fact_order_items
    WHERE (length(product_id) > 50 OR length(seller_id) > 50) IS NOT TRUE
      AND (order_id IS NULL OR order_id IN (SELECT order_id FROM loaded_orders))
), products AS (
    SELECT *
    FROM product_dimensions
    WHERE export = 'new'
      AND (length(product_id) > 50 OR length(product_category_name) > 100
           OR length(product_category_name_english) > 100) IS NOT TRUE
)
SELECT order_id, item_sequence, product_id, seller_id, price, order_status, total_amount, customer_state, date_id,
       is_weekend, product_category_name_english, product_weight_g, seller_state
FROM lines
FULL JOIN loaded_orders USING (order_id)
LEFT JOIN loaded_customers USING (customer_id)
LEFT JOIN gold_dim_date ON date_id = order_purchase_timestamp::DATE
LEFT JOIN products USING (product_id)
LEFT JOIN loaded_sellers USING (seller_id)
