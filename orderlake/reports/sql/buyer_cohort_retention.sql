-- uses: buyer_orders
WITH cohorts AS (
    SELECT customer_unique_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM buyer_orders
    GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS orders, active_buyers / cohort_size AS retention
FROM buyer_orders
JOIN cohorts USING (customer_unique_id)
GROUP BY 1, 2, 3
