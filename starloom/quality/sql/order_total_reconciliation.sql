WITH orders AS (
    SELECT sales_order_id, sales_order_number, sub_total, count(sales_order_detail_id) AS line_count,
           coalesce(sum(line_total), 0) AS lines_total
    FROM sales_order_header FULL JOIN sales_order_detail USING (sales_order_id) GROUP BY ALL
)
SELECT sales_order_id, CASE
    WHEN sales_order_number IS NULL THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
    WHEN sub_total IS NULL THEN 'no_subtotal' WHEN abs(sub_total - lines_total) > 0.01 THEN 'mismatch'
END AS finding, line_count, lines_total, sub_total
FROM orders WHERE finding IS NOT NULL
