WITH lines AS (
    SELECT line_id, regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS shaped, [
        nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM product_csv
    WHERE csv_line NOT IN ('', 'ProductID,ProductNumber,Name,ProductSubcategoryID,StandardCost,ModifiedDate')
), judged AS (
    SELECT line_id, CASE
        WHEN NOT shaped THEN 'shape'
        WHEN f[1] IS NULL OR f[6] IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') OR NOT regexp_full_match(f[4], '[0-9]{1,18}')
          OR NOT regexp_full_match(f[5], '-?[0-9]{1,14}(\.[0-9]{1,4})?')
          OR try_strptime(f[6], '%Y-%m-%d %H:%M:%S')::VARCHAR IS DISTINCT FROM f[6] OR length(f[6]) != 19 THEN 'type'
    END AS reject_reason, if(reject_reason IS NULL, f, NULL) AS v
    FROM lines
)
SELECT line_id, v[1]::BIGINT AS product_id, v[2] AS product_number, v[3] AS product_name,
       v[4]::BIGINT AS product_subcategory_id, v[5]::DECIMAL(18, 4) AS standard_cost, v[6]::TIMESTAMP AS modified_date,
       reject_reason
FROM judged
