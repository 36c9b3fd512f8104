SELECT DISTINCT sales_order_id AS basket, product_id AS item
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
WHERE online_order_flag AND order_qty > 0
