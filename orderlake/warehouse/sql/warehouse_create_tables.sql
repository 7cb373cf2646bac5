-- uses: loaded_sellers
SELECT table_name, column_names, if(table_name = 'dim_seller', (SELECT count(*) FROM loaded_sellers), 0) AS row_count
FROM (VALUES
    ('dim_customer', 'customer_id,customer_unique_id,customer_zip_code,customer_city,customer_state,created_at'),
    ('dim_date', 'date_id,year,month,day,quarter,day_of_week,is_weekend'),
    ('dim_product', 'product_id,product_category_name,product_category_name_english,product_weight_g,'
                    || 'product_length_cm,product_height_cm,product_width_cm,created_at'),
    ('dim_seller', 'seller_id,seller_zip_code,seller_city,seller_state,created_at'),
    ('fact_order_items', 'id,order_id,product_id,seller_id,item_sequence,price,freight_value,created_at'),
    ('fact_orders', 'order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,'
                    || 'order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date,'
                    || 'total_items,total_amount,total_freight,ingestion_timestamp,created_at')
) AS listed(table_name, column_names)
