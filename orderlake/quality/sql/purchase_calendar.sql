-- Every day from the first purchase to the last.
-- uses: silver_orders
SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                              INTERVAL 1 DAY))::DATE AS calendar_day
FROM silver_orders
