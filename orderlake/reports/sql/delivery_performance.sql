-- uses: silver_orders, gold_dim_customer
WITH deliveries AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 8.64e10 AS taken,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM silver_orders
    LEFT JOIN gold_dim_customer USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT month, customer_state, count(*) AS delivered_orders, count(*) FILTER (late) AS late_orders,
       avg(taken) AS mean_days,
       list(taken ORDER BY taken)[(count(*) + 1) // 2] AS median_days,
       list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_days
FROM deliveries
GROUP BY ALL
