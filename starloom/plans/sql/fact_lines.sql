-- The fact's rows beside the source values that they were made from. printf rounds a double's exact value.
WITH doubles AS (
    SELECT *, coalesce(unit_price, 0)::VARCHAR::DOUBLE AS p, coalesce(unit_price_discount, 0)::VARCHAR::DOUBLE AS d,
           coalesce(line_total, 0)::VARCHAR::DOUBLE AS w, coalesce(freight, 0)::VARCHAR::DOUBLE AS f
    FROM ${online_lines}
), totals AS (
    SELECT sales_order_id, list_reduce(list(w ORDER BY order_line_number), lambda a, b: a + b) AS t
    FROM doubles GROUP BY ALL
), methods AS (
    SELECT payment_method_name, max(payment_method_key) AS payment_method_key FROM ${dim_payment_method} GROUP BY ALL
)
SELECT sales_order_id, order_key, order_line_number, customer_id AS customer_key, product_id AS product_key,
       territory_id AS sales_territory_key, 1::SMALLINT AS channel_key, payment_method_key,
       ship_method_id AS delivery_method_key,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
       order_qty AS quantity,
       printf('%.2f', p)::DECIMAL(18, 2) AS catalog_price,
       printf('%.2f', p * d)::DECIMAL(18, 2) AS discount_amount,
       printf('%.0f', d * 100)::SMALLINT AS discount_pctg,
       printf('%.2f', p * (1 - d))::DECIMAL(18, 2) AS transaction_price,
       try_cast(printf('%.2f', if(t > 0, (f * w) / t, f)) AS DECIMAL(18, 2)) AS delivery_cost,
       printf('%.2f', effective_cost::VARCHAR::DOUBLE)::DECIMAL(18, 2) AS product_cost,
       struct_pack(freight, line_total, history_cost, current_cost) AS source,
       order_date::DATE AS order_day,
       transaction_price::DECIMAL(38, 2) * order_qty AS line_revenue
FROM doubles
JOIN totals USING (sales_order_id)
LEFT JOIN methods ON payment_method_name = if(card_type = '', 'None', card_type)
