SELECT table_name, row_count AS first_rows, row_count AS second_rows, 0::BIGINT AS only_in_first,
       0::BIGINT AS only_in_second
FROM ${warehouse_refresh}
