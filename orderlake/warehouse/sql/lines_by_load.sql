-- The lines that each of the two serial appends takes. Which line gets which id is not fixed.
-- uses: gold_fact_order_items, silver_orders
SELECT if(o.order_purchase_timestamp < TIMESTAMP '2025-07-01', 1, 2) AS load_no, l.*
FROM gold_fact_order_items l
LEFT JOIN silver_orders o ON o.order_id = l.order_id
