SELECT split_part(table_name, '_', 1) AS schema_name, table_name, if(schema_name = 'fact', 0, row_count) AS row_count
FROM ${warehouse_refresh}
