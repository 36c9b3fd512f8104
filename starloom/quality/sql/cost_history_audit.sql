WITH versions AS (
    SELECT *, coalesce(end_date, 'infinity') AS ends, ends < start_date AS inverted, count(*) AS copies
    FROM product_cost_history GROUP BY product_id, start_date, end_date, standard_cost
), reached AS (
    SELECT *, max(ends) OVER (
        PARTITION BY product_id, inverted ORDER BY start_date, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM versions
)
SELECT product_id, count(*) AS version_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (inverted) AS inverted_count,
       count(*) FILTER (NOT inverted AND start_date <= reach) AS overlap_count,
       count(*) FILTER (NOT inverted AND start_date - INTERVAL 24 HOUR > reach) AS gap_count
FROM reached GROUP BY ALL
