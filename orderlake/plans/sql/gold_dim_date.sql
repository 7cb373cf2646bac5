-- uses: silver_orders
SELECT date_id, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month, day(date_id)::INTEGER AS day,
       quarter(date_id)::INTEGER AS quarter, (dayofweek(date_id) + 1)::INTEGER AS day_of_week,
       isodow(date_id) >= 6 AS is_weekend
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date_id FROM silver_orders)
WHERE date_id IS NOT NULL
