-- This holds for tables that have rows. The job reports an empty table too, with zeros.
WITH keys(table_name, key_columns, key) AS (
    SELECT 'dim_product', 'product_key', json_array(product_key) FROM ${dim_product}
    UNION ALL SELECT 'dim_product', 'product_code', json_array(product_code) FROM ${dim_product}
    UNION ALL SELECT 'dim_customer', 'customer_key', json_array(customer_key) FROM ${dim_customer}
    UNION ALL SELECT 'dim_geography', 'geography_key', json_array(geography_key) FROM ${dim_geography}
    UNION ALL SELECT 'dim_geography', 'city_name,country_code', json_array(city_name, country_code)
    FROM ${dim_geography}
    UNION ALL SELECT 'dim_payment_method', 'payment_method_name', json_array(payment_method_name)
    FROM ${dim_payment_method}
    UNION ALL SELECT 'fact_online_sales', 'order_key,order_line_number', json_array(order_key, order_line_number)
    FROM ${fact_online_sales}
    UNION ALL SELECT 'product_cost_history', 'product_id,start_date', json_array(product_id, start_date)
    FROM product_cost_history
    UNION ALL SELECT 'business_entity_address', 'business_entity_id,address_type_id',
        json_array(business_entity_id, address_type_id)
    FROM business_entity_address
)
SELECT table_name, key_columns, sum(n)::BIGINT AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, max(n) = 1 AS is_unique
FROM (SELECT *, count(*) AS n FROM keys GROUP BY ALL) GROUP BY ALL
