-- uses: quality_suite
WITH expected(table_name, expected_rows) AS (
    SELECT 'fact_orders', count(DISTINCT key) FROM order_messages
    UNION ALL
    SELECT 'dim_customer', count(*) FROM raw_customers
), verdicts AS (
    SELECT table_name,
           if(check_name = 'row_count', rows_checked BETWEEN 0.9 * expected_rows AND 1.1 * expected_rows, success) AS ok
    FROM quality_suite
    JOIN expected USING (table_name)
)
SELECT coalesce(table_name, 'overall') AS scope, count(*)::INTEGER AS total_checks,
       count_if(ok)::INTEGER AS passed, count_if(NOT ok)::INTEGER AS failed, bool_and(ok) AS success,
       if(bool_and(ok), 0, 1) AS exit_code
FROM verdicts
GROUP BY ROLLUP (table_name)
