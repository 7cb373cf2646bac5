-- uses: purchase_calendar
WITH dated AS (
    SELECT order_purchase_timestamp::DATE AS opens, order_estimated_delivery_date::DATE AS promised,
           coalesce(order_delivered_customer_date::DATE,
                    if(order_status IN ('delivered', 'canceled', 'unavailable'), kafka_timestamp::DATE, NULL),
                    DATE 'infinity') AS finished
    FROM silver_orders
    WHERE order_purchase_timestamp IS NOT NULL
), spans AS (
    SELECT opens, promised, greatest(opens, finished) AS closes FROM dated
)
SELECT calendar_day AS report_date,
       count(*) FILTER (opens = calendar_day) AS opened,
       count(*) FILTER (closes = calendar_day) AS closed,
       count(*) FILTER (closes > calendar_day) AS open_orders,
       count(*) FILTER (closes > calendar_day AND promised < calendar_day) AS overdue_orders
FROM purchase_calendar
LEFT JOIN spans ON calendar_day BETWEEN opens AND closes
GROUP BY calendar_day
