WITH fact AS MATERIALIZED ${fact_lines},
grid AS (
    SELECT sales_territory_key,
           unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM fact))::DATE AS full_date
    FROM (SELECT DISTINCT sales_territory_key FROM fact)
), echoes AS (SELECT *, unnest(range(28))::INTEGER AS age FROM fact)
SELECT g.sales_territory_key, full_date, sum(if(age = 0, line_revenue, 0)) AS revenue,
       sum(if(age < 7, line_revenue, 0)) AS revenue_7d, count(DISTINCT customer_key) AS customers_28d
FROM grid g
LEFT JOIN echoes e ON e.sales_territory_key IS NOT DISTINCT FROM g.sales_territory_key AND order_day + age = full_date
GROUP BY ALL
