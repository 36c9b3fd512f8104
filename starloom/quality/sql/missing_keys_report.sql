WITH missing(source_table, missing_id) AS (
    SELECT 'product_cost_history', product_id FROM product_cost_history ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'sales_order_detail', product_id FROM sales_order_detail ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'sales_order_header', customer_id
    FROM sales_order_header ANTI JOIN sales_customer USING (customer_id) WHERE customer_id IS NOT NULL
)
SELECT source_table, missing_id, count(*) AS source_rows, count(*) OVER (PARTITION BY source_table) AS missing_total
FROM missing GROUP BY source_table, missing_id
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY missing_id) <= 10
