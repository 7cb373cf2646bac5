-- uses: silver_orders, dim_customer_history
SELECT o.*, version_no, customer_zip_code, customer_city, customer_state
FROM (SELECT order_id, customer_id, order_purchase_timestamp::DATE AS purchase_date FROM silver_orders) o
LEFT JOIN dim_customer_history h
       ON h.customer_id = o.customer_id
      AND purchase_date >= coalesce(valid_from, DATE '-infinity')
      AND purchase_date < coalesce(valid_to, DATE 'infinity')
