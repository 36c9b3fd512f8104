WITH sold AS (
    SELECT year(order_day)::SMALLINT AS calendar_year, sales_territory_key, product_key, product_name,
           sum(quantity)::BIGINT AS units, sum(line_revenue) AS revenue
    FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key) GROUP BY ALL
)
SELECT calendar_year, sales_territory_key,
       (row_number() OVER (market ORDER BY revenue DESC, product_key))::INTEGER AS sales_rank,
       product_key, product_name, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM sold WINDOW market AS (PARTITION BY calendar_year, sales_territory_key) QUALIFY sales_rank <= 10
