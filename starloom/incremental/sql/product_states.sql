-- Of a product's states at the same time, the source's own row counts, or else the last line.
SELECT * FROM (FROM product UNION ALL BY NAME FROM ${product_csv_ingest} WHERE reject_reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY product_id, modified_date ORDER BY line_id DESC NULLS FIRST) = 1
