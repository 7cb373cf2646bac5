-- uses: gold_fact_orders, gold_dim_date
SELECT date_id, is_weekend, count(*) AS orders, coalesce(sum(total_items), 0)::BIGINT AS item_count,
       coalesce(sum(total_amount::DECIMAL(18, 4)), 0)::DOUBLE AS revenue,
       coalesce(sum(total_freight::DECIMAL(18, 4)), 0)::DOUBLE AS freight,
       sum(total_amount::DECIMAL(18, 4))::DOUBLE / count(total_amount) AS mean_order_value,
       coalesce(sum(sum(total_amount::DECIMAL(18, 4))) OVER (ORDER BY date_id RANGE INTERVAL 6 DAY PRECEDING),
                0)::DOUBLE AS revenue_7d
FROM gold_dim_date
JOIN gold_fact_orders ON order_purchase_timestamp::DATE = date_id
GROUP BY date_id, is_weekend
