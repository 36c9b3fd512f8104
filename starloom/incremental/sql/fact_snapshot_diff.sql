WITH sides AS (
    SELECT side, sales_order_id, order_line_number, line_revenue,
           [UNPACK(alias(COLUMNS(* EXCLUDE (side, source, order_day, line_revenue))))] AS names,
           [UNPACK(COLUMNS(* EXCLUDE (side, source, order_day, line_revenue))::VARCHAR)] AS texts
    FROM (SELECT 'old' AS side, * FROM ${fact_lines} UNION ALL SELECT 'new', * FROM ${merged_fact_lines})
)
SELECT sales_order_id, order_line_number,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS diff_type,
       if(diff_type = 'changed', array_to_string(
           list_filter(o.names, lambda name, i: o.texts[i] IS DISTINCT FROM n.texts[i]), ','
       ), NULL) AS changed_columns,
       coalesce(n.line_revenue, 0) - coalesce(o.line_revenue, 0) AS revenue_change
FROM (FROM sides WHERE side = 'old') o
FULL JOIN (FROM sides WHERE side = 'new') n USING (sales_order_id, order_line_number)
WHERE o.texts IS DISTINCT FROM n.texts
