WITH buyers AS (
    SELECT customer_key, (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days,
           count(DISTINCT order_key) AS order_count, sum(line_revenue) AS revenue
    FROM ${fact_lines} GROUP BY customer_key
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers WHERE customer_key IS NOT NULL
