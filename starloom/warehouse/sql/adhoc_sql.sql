SELECT territory_id, sales_territory_name, count(DISTINCT sales_order_id) AS source_orders,
       count(DISTINCT order_key) AS loaded_orders, count(order_key) AS loaded_lines
FROM sales_order_header
LEFT JOIN ${fact_online_sales} f ON order_key = sales_order_number
LEFT JOIN ${dim_sales_territory} t ON t.sales_territory_key = territory_id
WHERE online_order_flag GROUP BY ALL
