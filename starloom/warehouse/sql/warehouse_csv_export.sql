SELECT table_name, header_line, count(*) AS row_count, sum(strlen(csv_record) + 2)::BIGINT AS data_bytes
FROM ${warehouse_csv_records} GROUP BY ALL
