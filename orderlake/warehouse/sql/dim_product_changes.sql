-- uses: product_dimensions
WITH earlier AS (SELECT * EXCLUDE (export) FROM product_dimensions WHERE export = 'old'),
     later AS (SELECT * EXCLUDE (export) FROM product_dimensions WHERE export = 'new')
SELECT product_id, if(product_id IN (SELECT product_id FROM earlier), 'update', 'insert') AS change_type,
       * EXCLUDE (product_id)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT product_id, 'delete', * EXCLUDE (product_id) FROM earlier ANTI JOIN later USING (product_id)
