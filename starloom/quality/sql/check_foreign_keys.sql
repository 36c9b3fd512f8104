WITH relationships(table_name, column_name, parent_table) AS (VALUES
    ('fact_online_sales', 'customer_key', 'dim_customer'),
    ('fact_online_sales', 'product_key', 'dim_product'),
    ('fact_online_sales', 'sales_territory_key', 'dim_sales_territory'),
    ('fact_online_sales', 'channel_key', 'dim_order_channel'),
    ('fact_online_sales', 'payment_method_key', 'dim_payment_method'),
    ('fact_online_sales', 'delivery_method_key', 'dim_delivery_method'),
    ('fact_online_sales', 'order_date_key', 'dim_date'),
    ('fact_online_sales', 'ship_date_key', 'dim_date'),
    ('dim_customer', 'geography_key', 'dim_geography'),
    ('dim_geography', 'sales_territory_key', 'dim_sales_territory')
), stored AS MATERIALIZED ${warehouse_texts},
used AS (
    SELECT relationships.*, texts[list_position(names, column_name)] AS key
    FROM relationships LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name, parent_table, count(key) AS checked_rows,
       count(key) FILTER (found IS NULL) AS violations, count(DISTINCT key) FILTER (found IS NULL) AS missing_keys
FROM used
LEFT JOIN (SELECT table_name AS parent_table, texts[1] AS key, true AS found FROM stored) USING (parent_table, key)
GROUP BY ALL
