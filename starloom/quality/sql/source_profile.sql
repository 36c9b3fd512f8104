-- This holds for tables that have rows. The job reports an empty table too, with zeros.
WITH cells AS (
    SELECT 'sales_order_header' AS table_name, unnest([UNPACK(alias(COLUMNS(*)))]) AS column_name,
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) AS value
    FROM sales_order_header
    UNION ALL
    SELECT 'sales_order_detail', unnest([UNPACK(alias(COLUMNS(*)))]), unnest([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM sales_order_detail
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
       max(copies) AS top_value_rows
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells) GROUP BY ALL
