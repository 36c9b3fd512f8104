WITH sold AS (
    SELECT category_key, date_trunc('month', order_day) AS m, sum(line_revenue) AS amount
    FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key) GROUP BY ALL
), grid AS (
    SELECT category_key, unnest((SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) FROM sold)) AS month,
           (SELECT min(m) FROM sold) AS first_month
    FROM (SELECT DISTINCT category_key FROM sold)
)
SELECT g.category_key, strftime(month, '%Y%m')::INTEGER AS order_month,
       sum(if(m = month, amount, 0)) AS revenue,
       sum(if(m <= month AND year(m) = year(month), amount, 0)) AS revenue_ytd,
       sum(if(m = month - INTERVAL 1 YEAR, amount, 0)) FILTER (month - INTERVAL 1 YEAR >= first_month)
           AS prior_year_revenue,
       revenue::DOUBLE / nullif(prior_year_revenue, 0)::DOUBLE AS year_ratio
FROM grid g JOIN sold s ON s.category_key IS NOT DISTINCT FROM g.category_key GROUP BY g.category_key, month
