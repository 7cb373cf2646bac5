-- uses: purchase_calendar
WITH days AS (
    SELECT calendar_day AS purchase_date, count(order_id) AS orders
    FROM purchase_calendar
    LEFT JOIN silver_orders ON order_purchase_timestamp::DATE = calendar_day
    GROUP BY ALL
)
SELECT *,
       (lag(orders, 7) OVER by_day + lag(orders, 14) OVER by_day + lag(orders, 21) OVER by_day
        + lag(orders, 28) OVER by_day) / 4 AS expected,
       CASE WHEN expected IS NULL THEN 'unknown'
            WHEN orders < expected / 2 THEN 'low'
            WHEN orders > expected * 2 THEN 'high'
            ELSE 'ok'
       END AS verdict
FROM days
WINDOW by_day AS (ORDER BY purchase_date)
