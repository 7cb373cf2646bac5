-- uses: gold_fact_order_items
WITH priced AS (
    SELECT order_id, item_sequence, product_id, price FROM gold_fact_order_items WHERE price > 0
), medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced
JOIN medians USING (product_id)
WHERE price > 4 * median_price OR price < median_price / 4
