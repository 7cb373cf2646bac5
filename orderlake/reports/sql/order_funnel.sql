-- uses: silver_orders
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS placed,
       count(coalesce(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)) AS approved,
       count(coalesce(order_delivered_carrier_date, order_delivered_customer_date)) AS shipped,
       count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS lost,
       delivered / placed AS delivered_share
FROM silver_orders
GROUP BY 1
