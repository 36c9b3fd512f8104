WITH fitting AS (
    SELECT 'dim_date' AS table_name, date_key::BIGINT AS key FROM ${dim_date}
    UNION ALL SELECT 'dim_order_channel', order_channel_key FROM ${dim_order_channel}
    UNION ALL SELECT 'dim_sales_territory', sales_territory_key FROM ${dim_sales_territory}
    WHERE sales_territory_key BETWEEN -32768 AND 32767 AND length(country_code) <= 2
      AND greatest(length(sales_territory_name), length(country_name)) <= 50
    UNION ALL SELECT 'dim_delivery_method', delivery_method_key FROM ${dim_delivery_method}
    WHERE delivery_method_key BETWEEN -32768 AND 32767 AND length(delivery_method_name) <= 20
    UNION ALL SELECT 'dim_payment_method', payment_method_key FROM ${dim_payment_method}
    WHERE payment_method_key <= 32767 AND length(payment_method_name) <= 20
    UNION ALL SELECT 'dim_geography', geography_key FROM ${dim_geography}
    WHERE geography_key <= 32767 AND coalesce(sales_territory_key, 0) BETWEEN -32768 AND 32767
      AND length(city_name) <= 30 AND length(country_name) <= 50 AND length(country_code) <= 2
    UNION ALL SELECT 'dim_product', product_key FROM ${dim_product}
    WHERE product_key BETWEEN -2147483648 AND 2147483647
      AND greatest(0, subcategory_key, category_key) <= 32767 AND least(0, subcategory_key, category_key) >= -32768
      AND length(product_code) <= 12 AND greatest(length(product_name), length(subcategory_name)) <= 40
      AND greatest(0, length(category_name)) <= 30
    UNION ALL SELECT 'dim_customer', customer_key FROM ${dim_customer}
    WHERE greatest(0, geography_key) <= 32767
      AND greatest(0, length(first_name)) <= 25 AND greatest(0, length(last_name)) <= 45
), accepted AS (
    SELECT table_name, count(*) AS n FROM fitting GROUP BY ALL
    UNION ALL SELECT 'fact_online_sales', count(*) FROM ${fact_conformed_load}
    WHERE product_key IN (SELECT key FROM fitting WHERE table_name = 'dim_product')
      AND (customer_key IS NULL OR customer_key IN (SELECT key FROM fitting WHERE table_name = 'dim_customer'))
      AND (sales_territory_key IS NULL
           OR sales_territory_key IN (SELECT key FROM fitting WHERE table_name = 'dim_sales_territory'))
      AND (payment_method_key IS NULL
           OR payment_method_key IN (SELECT key FROM fitting WHERE table_name = 'dim_payment_method'))
      AND (delivery_method_key IS NULL
           OR delivery_method_key IN (SELECT key FROM fitting WHERE table_name = 'dim_delivery_method'))
)
SELECT table_name, coalesce(n, 0) AS accepted_rows, row_count - accepted_rows AS quarantined_rows
FROM ${warehouse_refresh} LEFT JOIN accepted USING (table_name)
