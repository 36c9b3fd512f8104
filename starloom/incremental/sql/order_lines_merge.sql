SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price, unit_price_discount, line_total,
       change_id AS last_change_id
FROM (
    FROM sales_order_detail
    UNION ALL BY NAME
    FROM order_changes WHERE source_table = 'detail' AND sales_order_detail_id IS NOT NULL AND (change_type = 'delete'
        OR change_type IN ('insert', 'update') AND product_id IS NOT NULL AND order_qty IS NOT NULL)
)
QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'delete'
