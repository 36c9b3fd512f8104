SELECT card_type, (
           SELECT max(payment_method_key) FROM ${dim_payment_method}
           WHERE payment_method_name = coalesce(nullif(c.card_type, ''), 'None')
       ) AS payment_method_key,
       count(DISTINCT c.credit_card_id) AS card_count, count(sales_order_id) AS online_orders
FROM credit_card c LEFT JOIN sales_order_header h ON h.credit_card_id = c.credit_card_id AND online_order_flag
GROUP BY card_type
