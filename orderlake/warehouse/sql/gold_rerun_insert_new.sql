-- uses: first_run_orders, gold_fact_orders
SELECT *, 1 AS loaded_in_run FROM first_run_orders
UNION ALL
SELECT *, 2 FROM gold_fact_orders ANTI JOIN first_run_orders USING (order_id)
