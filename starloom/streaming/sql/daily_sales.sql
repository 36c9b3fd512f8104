SELECT order_day, category_key, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(line_revenue) AS revenue
FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key) GROUP BY ALL
