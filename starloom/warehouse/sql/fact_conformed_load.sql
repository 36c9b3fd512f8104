WITH accepted AS MATERIALIZED (
    SELECT * FROM ${fact_online_sales}
    WHERE length(order_key) <= 10 AND product_key BETWEEN -2147483648 AND 2147483647
      AND greatest(order_line_number, sales_territory_key, payment_method_key, delivery_method_key) <= 32767
      AND least(0, sales_territory_key, delivery_method_key) >= -32768
      AND greatest(abs(catalog_price), abs(discount_amount), abs(transaction_price), abs(delivery_cost)) < 100000
      AND abs(product_cost) < 1000000
      AND (customer_key IS NULL OR customer_key IN (SELECT customer_id FROM sales_customer))
      AND product_key IN (SELECT product_id FROM product)
      AND (sales_territory_key IS NULL OR sales_territory_key IN (SELECT #1 FROM ${dim_sales_territory}))
      AND (delivery_method_key IS NULL OR delivery_method_key IN (SELECT #1 FROM ${dim_delivery_method}))
      AND order_date_key IN (SELECT date_key FROM ${dim_date})
      AND (ship_date_key IS NULL OR ship_date_key IN (SELECT date_key FROM ${dim_date}))
)
SELECT * REPLACE (
    order_line_number::SMALLINT AS order_line_number, product_key::INTEGER AS product_key,
    sales_territory_key::SMALLINT AS sales_territory_key, payment_method_key::SMALLINT AS payment_method_key,
    delivery_method_key::SMALLINT AS delivery_method_key, catalog_price::DECIMAL(7, 2) AS catalog_price,
    discount_amount::DECIMAL(7, 2) AS discount_amount, transaction_price::DECIMAL(7, 2) AS transaction_price,
    delivery_cost::DECIMAL(7, 2) AS delivery_cost, product_cost::DECIMAL(8, 2) AS product_cost
) FROM accepted
