SELECT order_key, order_line_number, full_date, customer_key, first_name, last_name, product_key, product_name,
       subcategory_name, category_name, sales_territory_name, country_code, channel_name, payment_method_name,
       delivery_method_name, quantity, transaction_price, delivery_cost, product_cost, line_revenue AS revenue
FROM ${fact_lines}
LEFT JOIN ${dim_date} ON date_key = order_date_key
LEFT JOIN ${dim_customer} USING (customer_key)
LEFT JOIN ${dim_product} USING (product_key)
LEFT JOIN ${dim_sales_territory} USING (sales_territory_key)
LEFT JOIN ${dim_order_channel} ON order_channel_key = channel_key
LEFT JOIN ${dim_payment_method} USING (payment_method_key)
LEFT JOIN ${dim_delivery_method} USING (delivery_method_key)
