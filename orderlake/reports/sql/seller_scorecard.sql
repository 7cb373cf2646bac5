-- uses: gold_fact_order_items, silver_orders, gold_dim_seller
WITH sales AS (
    SELECT seller_id, order_id, count(*) AS lines_sold, sum(price::DECIMAL(18, 4)) AS amount
    FROM gold_fact_order_items
    GROUP BY ALL
), seller_orders AS (
    SELECT *, (epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS handling
    FROM sales
    JOIN silver_orders USING (order_id)
)
SELECT seller_id, seller_state, coalesce(sum(lines_sold), 0)::BIGINT AS line_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue, count(order_id) AS orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_orders,
       avg(handling) FILTER (handling >= 0) AS mean_handling_hours
FROM gold_dim_seller
LEFT JOIN seller_orders USING (seller_id)
GROUP BY ALL
