WITH records AS (SELECT * FROM ${warehouse_csv_records} WHERE table_name = 'dim_product')
SELECT row_number() OVER (ORDER BY try_cast(texts[1] AS BIGINT)) AS record_number, csv_record FROM records
UNION ALL SELECT DISTINCT 0, header_line FROM records
