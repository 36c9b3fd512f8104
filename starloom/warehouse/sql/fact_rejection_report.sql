WITH breaches AS (
    SELECT order_key, line_revenue, unnest([
        if(length(order_key) > 10, 'type:order_key', NULL),
        if(order_line_number > 32767, 'type:order_line_number', NULL),
        if(product_key NOT BETWEEN -2147483648 AND 2147483647, 'type:product_key', NULL),
        if(sales_territory_key NOT BETWEEN -32768 AND 32767, 'type:sales_territory_key', NULL),
        if(payment_method_key > 32767, 'type:payment_method_key', NULL),
        if(delivery_method_key NOT BETWEEN -32768 AND 32767, 'type:delivery_method_key', NULL),
        if(abs(catalog_price) >= 1e5, 'type:catalog_price', NULL),
        if(abs(discount_amount) >= 1e5, 'type:discount_amount', NULL),
        if(abs(transaction_price) >= 1e5, 'type:transaction_price', NULL),
        if(abs(delivery_cost) >= 1e5, 'type:delivery_cost', NULL),
        if(abs(product_cost) >= 1e6, 'type:product_cost', NULL),
        if(customer_key NOT IN (SELECT customer_id FROM sales_customer), 'parent:customer_key', NULL),
        if(product_key NOT IN (SELECT product_id FROM product), 'parent:product_key', NULL),
        if(sales_territory_key NOT IN (SELECT #1 FROM ${dim_sales_territory}), 'parent:sales_territory_key', NULL),
        if(delivery_method_key NOT IN (SELECT #1 FROM ${dim_delivery_method}), 'parent:delivery_method_key', NULL),
        if(order_date_key NOT IN (SELECT date_key FROM ${dim_date}), 'parent:order_date_key', NULL),
        if(ship_date_key NOT IN (SELECT date_key FROM ${dim_date}), 'parent:ship_date_key', NULL)
    ]) AS broken_rule
    FROM ${fact_lines}
)
SELECT broken_rule, count(*) AS line_count, count(DISTINCT order_key) AS order_count, sum(line_revenue) AS revenue
FROM breaches WHERE broken_rule IS NOT NULL GROUP BY ALL
