WITH sold AS (
    SELECT product_id AS product_key, coalesce(sum(line_revenue), 0) AS revenue
    FROM product LEFT JOIN ${fact_lines} f ON f.product_key = product_id GROUP BY product_id
)
SELECT *, if(revenue > 0, row_number() OVER w, NULL) AS sales_rank,
       if(revenue > 0, sum(revenue) OVER w, NULL) AS running_revenue, CASE
           WHEN revenue <= 0 THEN 'none'
           WHEN running_revenue - revenue < 0.80 * sum(greatest(revenue, 0)) OVER () THEN 'A'
           WHEN running_revenue - revenue < 0.95 * sum(greatest(revenue, 0)) OVER () THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM sold WINDOW w AS (ORDER BY revenue DESC, product_key)
