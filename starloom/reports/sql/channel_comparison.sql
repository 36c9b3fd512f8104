SELECT strftime(order_date, '%Y%m')::INTEGER AS order_month, territory_id,
       count(DISTINCT sales_order_id) FILTER (online_order_flag) AS online_orders,
       coalesce(sum(line_total) FILTER (online_order_flag), 0) AS online_value,
       count(DISTINCT sales_order_id) FILTER (NOT online_order_flag) AS store_orders,
       coalesce(sum(line_total) FILTER (NOT online_order_flag), 0) AS store_value,
       online_value::DOUBLE / nullif(online_value + store_value, 0)::DOUBLE AS online_share
FROM sales_order_header LEFT JOIN sales_order_detail USING (sales_order_id) GROUP BY order_month, territory_id
