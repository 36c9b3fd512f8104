WITH steps AS (SELECT unnest([1, 2, 3]) AS step_number, * FROM ${warehouse_refresh})
SELECT * REPLACE (if(step_number = 2 AND table_name = 'fact_online_sales', 0, row_count) AS row_count) FROM steps
