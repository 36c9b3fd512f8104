SELECT ['product', 'subcategory', 'category', 'total'][
           1 + bit_count(grouping(category_key, subcategory_key, product_key))
       ] AS hierarchy_level,
       category_key, subcategory_key, product_key, sum(line_revenue) AS revenue,
       sum(product_cost::DECIMAL(38, 2) * quantity) AS goods_cost, sum(delivery_cost) AS delivery_total,
       revenue - goods_cost - delivery_total AS margin, margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_ratio
FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key)
GROUP BY ROLLUP (category_key, subcategory_key, product_key) HAVING count(*) > 0
