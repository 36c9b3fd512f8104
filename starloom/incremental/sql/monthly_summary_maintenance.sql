SELECT order_date_key // 100 AS order_month, sales_territory_key, count(*) FILTER (sign = 1) AS line_count,
       (sum(quantity) FILTER (sign = 1))::BIGINT AS units, sum(line_revenue) FILTER (sign = 1) AS revenue,
       sum(line_revenue * sign) AS revenue_change
FROM (SELECT -1 AS sign, * FROM ${fact_lines} UNION ALL SELECT 1, * FROM ${merged_fact_lines})
GROUP BY ALL HAVING line_count > 0
