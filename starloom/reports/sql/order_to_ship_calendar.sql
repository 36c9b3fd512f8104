SELECT o.date_key // 100 AS order_month, s.date_key // 100 AS ship_month, delivery_method_key, count(*) AS line_count,
       sum(line_revenue) AS revenue, count(*) FILTER (o.is_weekend) AS weekend_order_lines,
       count(*) FILTER (s.is_weekend) AS weekend_ship_lines, avg(s.full_date - o.full_date) AS avg_days_to_ship
FROM ${fact_lines}
LEFT JOIN ${dim_date} o ON o.date_key = order_date_key
LEFT JOIN ${dim_date} s ON s.date_key = ship_date_key
GROUP BY ALL
