-- uses: silver_orders, loaded_orders, loaded_customers, gold_star_load
WITH gate AS (
    SELECT ((SELECT (count(*) NOT BETWEEN 90000 AND 110000)::INTEGER
                    + (count(order_purchase_timestamp) < count(*))::INTEGER
                    + (count(*) FILTER (order_status NOT IN ('created', 'approved', 'processing', 'invoiced',
                           'shipped', 'delivered', 'canceled', 'unavailable')) > 0)::INTEGER
             FROM loaded_orders)
          + (SELECT (count(*) NOT BETWEEN 90000 AND 110000)::INTEGER + (count(customer_state) < count(*))::INTEGER
             FROM loaded_customers)) AS failed
)
SELECT 1 AS task_no, 'silver' AS task_name, 'succeeded' AS state, 1 AS attempts,
       (SELECT count(*) FROM silver_orders) AS rows_written, NULL::INTEGER AS failed_checks
UNION ALL
SELECT 2, 'quality', if(failed = 0, 'succeeded', 'failed'), if(failed = 0, 1, 2), NULL, failed FROM gate
UNION ALL
SELECT 3, 'gold', if(failed = 0, 'succeeded', 'skipped'), if(failed = 0, 1, 0),
       if(failed = 0, (SELECT sum(rows_loaded)::BIGINT FROM gold_star_load), NULL), NULL
FROM gate
