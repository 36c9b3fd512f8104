WITH inserts AS (SELECT DISTINCT * FROM order_changes WHERE change_type = 'insert')
SELECT l.change_id AS line_change_id, h.change_id AS header_change_id, l.sales_order_id, l.product_id,
       l.changed_at AS line_changed_at, h.customer_id, h.changed_at AS header_changed_at
FROM inserts l LEFT JOIN inserts h ON h.source_table = 'header' AND h.sales_order_id = l.sales_order_id
    AND h.changed_at BETWEEN l.changed_at - INTERVAL 1 HOUR AND l.changed_at + INTERVAL 1 HOUR
WHERE l.source_table = 'detail'
