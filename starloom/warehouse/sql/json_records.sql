SELECT order_key, order_line_number, to_json(struct_pack(
    order_key, order_line_number, customer_key, product_key,
    order_date := strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE,
    ship_date := strptime(ship_date_key::VARCHAR, '%Y%m%d')::DATE,
    quantity := quantity, transaction_price := transaction_price::VARCHAR, delivery_cost := delivery_cost::VARCHAR
))::VARCHAR AS json_record
FROM ${fact_online_sales}
