SELECT split_part(table_name, '_', 1) AS schema_name, table_name, header_line AS column_names,
       0::BIGINT AS rows_after_create, if(table_name = 'dim_product', row_count, 0) AS rows_after_repeat,
       0::BIGINT AS rows_after_reset
FROM ${warehouse_csv_export}
