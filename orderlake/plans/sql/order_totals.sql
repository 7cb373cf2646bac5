-- uses: gold_fact_order_items
SELECT order_id,
       count(*)::INTEGER AS total_items,
       sum(price::DECIMAL(18, 4))::DOUBLE AS total_amount,
       sum(freight_value::DECIMAL(18, 4))::DOUBLE AS total_freight
FROM gold_fact_order_items
GROUP BY order_id
