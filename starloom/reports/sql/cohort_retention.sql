WITH lines AS (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY customer_key)) AS cohort
    FROM ${fact_lines} WHERE customer_key IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL)
SELECT strftime(cohort, '%Y%m')::INTEGER AS cohort_month,
       date_diff('month', cohort, order_day)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention_rate,
       sum(line_revenue) AS revenue
FROM lines JOIN sizes USING (cohort) GROUP BY cohort_month, months_since, cohort_size
