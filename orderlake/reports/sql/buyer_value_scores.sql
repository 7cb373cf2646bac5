-- uses: buyer_orders
WITH buyers AS (
    SELECT customer_unique_id, (DATE '2025-10-01' - max(order_purchase_timestamp)::DATE)::INTEGER AS recency_days,
           count(*) AS orders, round(coalesce(sum(total_amount::DECIMAL(18, 4)), 0), 2)::DOUBLE AS spend
    FROM buyer_orders
    GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
