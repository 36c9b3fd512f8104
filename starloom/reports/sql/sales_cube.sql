SELECT grouping(calendar_year, sales_territory_key, payment_method_key, delivery_method_key)::INTEGER AS rolled_up,
       calendar_year, sales_territory_key, payment_method_key, delivery_method_key, count(*) AS line_count,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(line_revenue) AS revenue
FROM (SELECT *, year(order_day)::SMALLINT AS calendar_year FROM ${fact_lines})
GROUP BY CUBE (calendar_year, sales_territory_key, payment_method_key, delivery_method_key) HAVING count(*) > 0
