WITH RECURSIVE links AS (
    SELECT customer_id, nullif(customer_unique_id, '') AS buyer
    FROM (FROM raw_customers UNION ALL BY NAME FROM raw_customer_deltas)
    WHERE customer_id <> ''
    GROUP BY ALL
), neighbours AS (
    SELECT DISTINCT a.buyer, b.buyer AS other FROM links a JOIN links b USING (customer_id) WHERE b.buyer IS NOT NULL
), reached AS (
    SELECT buyer, other FROM neighbours
    UNION
    SELECT r.buyer, n.other FROM reached r JOIN neighbours n ON n.buyer = r.other
), members AS (
    SELECT customer_id, min(other) AS root, count(DISTINCT other) AS buyer_ids
    FROM links
    LEFT JOIN reached USING (buyer)
    GROUP BY customer_id
)
SELECT customer_id, min(customer_id) OVER together AS group_id, count(*) OVER together AS accounts, buyer_ids
FROM members
WINDOW together AS (PARTITION BY root, if(root IS NULL, customer_id, NULL))
