SELECT sales_order_id, sales_order_number, customer_id, online_order_flag, territory_id, ship_method_id, credit_card_id,
       order_date, ship_date, sub_total, freight, change_id AS last_change_id
FROM (
    FROM sales_order_header
    UNION ALL BY NAME
    FROM order_changes WHERE source_table = 'header' AND (change_type = 'delete' OR change_type IN ('insert', 'update')
        AND sales_order_number IS NOT NULL AND online_order_flag IS NOT NULL AND order_date IS NOT NULL)
)
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'delete'
