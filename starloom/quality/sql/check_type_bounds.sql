WITH limits(table_name, column_name, longest, largest) AS (VALUES
    ('dim_product', 'product_key', NULL, 2147483647), ('dim_product', 'product_code', 12, NULL),
    ('dim_product', 'product_name', 40, NULL), ('dim_product', 'subcategory_name', 40, NULL),
    ('dim_product', 'category_name', 30, NULL),
    ('dim_customer', 'first_name', 25, NULL), ('dim_customer', 'last_name', 45, NULL),
    ('dim_geography', 'geography_key', NULL, 32767), ('dim_geography', 'city_name', 30, NULL),
    ('dim_geography', 'country_name', 50, NULL), ('dim_geography', 'country_code', 2, NULL),
    ('dim_sales_territory', 'sales_territory_name', 50, NULL),
    ('dim_payment_method', 'payment_method_name', 20, NULL), ('dim_delivery_method', 'delivery_method_name', 20, NULL),
    ('fact_online_sales', 'order_key', 10, NULL), ('fact_online_sales', 'order_line_number', NULL, 32767),
    ('fact_online_sales', 'catalog_price', NULL, 99999.99), ('fact_online_sales', 'discount_amount', NULL, 99999.99),
    ('fact_online_sales', 'transaction_price', NULL, 99999.99), ('fact_online_sales', 'delivery_cost', NULL, 99999.99),
    ('fact_online_sales', 'product_cost', NULL, 999999.99)
), checked AS (
    SELECT limits.*, texts[list_position(names, column_name)] AS value,
           if(largest = floor(largest), -largest - 1, -largest) AS smallest
    FROM limits LEFT JOIN ${warehouse_texts} USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (
    length(value) > longest OR try_cast(value AS DECIMAL(38, 2)) NOT BETWEEN smallest AND largest
) AS violations
FROM checked GROUP BY table_name, column_name
