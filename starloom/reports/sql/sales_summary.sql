SELECT year(order_day)::SMALLINT AS calendar_year, category_key, category_name, count(*) AS line_count,
       count(DISTINCT order_key) AS order_count, sum(quantity)::BIGINT AS units, sum(line_revenue) AS revenue,
       sum(discount_amount::DECIMAL(38, 2) * quantity) AS discount_total, sum(delivery_cost) AS delivery_total,
       avg(catalog_price)::DOUBLE AS avg_catalog_price, avg(discount_pctg) AS avg_discount_pctg
FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key) GROUP BY ALL
