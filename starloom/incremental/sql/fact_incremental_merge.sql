SELECT * EXCLUDE (source, order_day, line_revenue) FROM ${merged_fact_lines}
