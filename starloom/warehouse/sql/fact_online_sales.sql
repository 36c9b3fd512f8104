SELECT * EXCLUDE (sales_order_id, source, order_day, line_revenue) FROM ${fact_lines}
