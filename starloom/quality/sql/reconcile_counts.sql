WITH expected(table_name, source_rows) AS (
    SELECT 'dim_product', count(*) FROM product
    UNION ALL SELECT 'dim_customer', count(*) FROM sales_customer
    UNION ALL SELECT 'dim_sales_territory', count(*) FROM lookup_member WHERE list_name = 'sales_territory'
    UNION ALL SELECT 'dim_delivery_method', count(*) FROM lookup_member WHERE list_name = 'ship_method'
    UNION ALL SELECT 'dim_geography', count(*) FROM (SELECT DISTINCT city, state_province_id FROM postal_address)
    UNION ALL SELECT 'fact_online_sales', count(*) FROM sales_order_detail
    WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header WHERE NOT online_order_flag)
)
SELECT table_name, source_rows, row_count AS target_rows, row_count - source_rows AS row_difference,
       row_count = source_rows AS is_equal
FROM expected JOIN ${warehouse_refresh} USING (table_name)
