-- The true counts that the buyer sketches estimate.
-- uses: buyer_orders
SELECT ['month_state', 'month', 'state', 'total'][1 + grouping(month, customer_state)] AS level,
       month, customer_state, count(*) AS orders, count(DISTINCT customer_unique_id) AS buyers
FROM buyer_orders
GROUP BY CUBE (month, customer_state)
HAVING count(*) > 0
