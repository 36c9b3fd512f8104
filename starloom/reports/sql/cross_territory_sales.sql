SELECT h.sales_territory_key AS home_territory_key, f.sales_territory_key AS order_territory_key,
       h.sales_territory_key = f.sales_territory_key AS is_home, count(DISTINCT order_key) AS order_count,
       count(DISTINCT customer_key) AS customer_count, sum(line_revenue) AS revenue
FROM ${fact_lines} f LEFT JOIN ${customer_geography} h USING (customer_key) GROUP BY ALL
