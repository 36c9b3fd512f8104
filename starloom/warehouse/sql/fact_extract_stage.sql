SELECT order_key, order_line_number, customer_id, product_id, territory_id, ship_method_id, card_type, order_date,
       ship_date, order_qty, unit_price, unit_price_discount, line_total, freight, sub_total,
       effective_cost AS product_cost
FROM ${online_lines}
