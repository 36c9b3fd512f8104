SELECT 'dim_date' AS table_name, [date_key::BIGINT] AS key, t::VARCHAR AS content FROM ${dim_date} t
UNION ALL SELECT 'dim_order_channel', [order_channel_key], t::VARCHAR FROM ${dim_order_channel} t
UNION ALL SELECT 'dim_product', [product_key], t::VARCHAR FROM ${dim_product} t
UNION ALL SELECT 'fact_online_sales', [sales_order_id, order_line_number], t::VARCHAR
FROM (SELECT * EXCLUDE (source, order_day, line_revenue) FROM ${fact_lines}) t
