-- uses: first_run_orders, gold_fact_orders
SELECT present.*,
       CASE WHEN earlier.order_id IS NULL THEN 'inserted'
            WHEN present IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged'
       END AS merge_action
FROM gold_fact_orders present
LEFT JOIN first_run_orders earlier ON earlier.order_id = present.order_id
