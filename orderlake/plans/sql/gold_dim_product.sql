-- uses: product_dimensions
SELECT * EXCLUDE (export) FROM product_dimensions WHERE export = 'old'
