-- Every line of an online order, with its header, card type and unrounded cost.
WITH lines AS (
    SELECT d.* EXCLUDE (modified_date), h.* EXCLUDE (sales_order_id, modified_date, order_note),
           (row_number() OVER (PARTITION BY d.sales_order_id ORDER BY sales_order_detail_id))::INTEGER
               AS order_line_number
    FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id AND h.online_order_flag
), winners AS (
    SELECT l.sales_order_detail_id, v.standard_cost AS history_cost
    FROM lines l JOIN product_cost_history v USING (product_id)
    WHERE v.start_date <= l.order_date AND (v.end_date IS NULL OR l.order_date <= v.end_date)
    QUALIFY row_number() OVER (
        PARTITION BY l.sales_order_detail_id ORDER BY v.start_date DESC, v.standard_cost DESC NULLS LAST
    ) = 1
)
SELECT lines.*, sales_order_number AS order_key, coalesce(card_type, 'None') AS card_type,
       history_cost, standard_cost AS current_cost, coalesce(history_cost, standard_cost, 0) AS effective_cost
FROM lines
LEFT JOIN winners USING (sales_order_detail_id)
LEFT JOIN product USING (product_id)
LEFT JOIN credit_card USING (credit_card_id)
