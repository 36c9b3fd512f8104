SELECT year(order_day)::SMALLINT AS calendar_year, CASE
           WHEN source.history_cost IS NOT NULL THEN 'history' WHEN source.current_cost IS NOT NULL THEN 'product'
           ELSE 'none'
       END AS cost_source,
       product_id IS NOT NULL AS has_history, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
       sum(product_cost::DECIMAL(38, 2) * quantity) AS goods_cost
FROM ${fact_lines} LEFT JOIN (SELECT DISTINCT product_id FROM product_cost_history) ON product_id = product_key
GROUP BY ALL
