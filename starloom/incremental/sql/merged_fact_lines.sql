-- The fact with the merged headers and lines standing in for the source's.
WITH merged_headers AS (SELECT *, NULL AS order_note, NULL AS modified_date FROM ${order_headers_merge}),
merged_lines AS (SELECT *, NULL AS modified_date FROM ${order_lines_merge})
SELECT * FROM (
    WITH sales_order_header AS (FROM merged_headers), sales_order_detail AS (FROM merged_lines) FROM ${fact_lines}
)
