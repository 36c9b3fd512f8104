SELECT table_name, 'non_empty' AS check_name, '*' AS column_name, (row_count = 0)::BIGINT AS violations
FROM ${warehouse_refresh}
UNION ALL
SELECT table_name, check_name, column_name, count(names) FILTER (
    texts[list_position(names, column_name)] IS NULL
    OR check_name = 'not_blank' AND trim(texts[list_position(names, column_name)], ' ') = ''
)
FROM (
    SELECT check_name, table_name, unnest(checked) AS column_name FROM (VALUES
        ('not_null', 'dim_product', ['product_key']),
        ('not_null', 'dim_customer', ['customer_key']),
        ('not_null', 'fact_online_sales', ['order_key', 'product_key', 'order_date_key', 'quantity']),
        ('not_blank', 'dim_product', ['product_code', 'product_name']),
        ('not_blank', 'dim_customer', ['last_name']),
        ('not_blank', 'dim_geography', ['city_name']),
        ('not_blank', 'dim_payment_method', ['payment_method_name']),
        ('unresolved', 'dim_customer', ['geography_key']),
        ('unresolved', 'fact_online_sales',
            ['customer_key', 'sales_territory_key', 'payment_method_key', 'delivery_method_key'])
    ) AS checks(check_name, table_name, checked)
) LEFT JOIN ${warehouse_texts} USING (table_name)
GROUP BY table_name, check_name, column_name
