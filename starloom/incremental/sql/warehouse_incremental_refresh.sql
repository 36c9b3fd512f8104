-- The four tables that the feeds bear on, built from the snapshot and from the updated sources, and compared by key.
WITH merged_headers AS (SELECT *, NULL AS order_note, NULL AS modified_date FROM ${order_headers_merge}),
merged_lines AS (SELECT *, NULL AS modified_date FROM ${order_lines_merge}),
latest AS (SELECT * FROM ${product_states} QUALIFY modified_date = max(modified_date) OVER (PARTITION BY product_id)),
before AS (FROM ${fed_rows}),
after AS (
    WITH sales_order_header AS (FROM merged_headers), sales_order_detail AS (FROM merged_lines),
    product AS (FROM latest)
    FROM ${fed_rows}
),
compared AS (
    SELECT table_name, count(*) - count(before.content) AS added, count(*) - count(after.content) AS removed,
           count(*) FILTER (before.content != after.content) AS changed
    FROM before FULL JOIN after USING (table_name, key) GROUP BY table_name
)
SELECT table_name, coalesce(added, 0) AS rows_added, coalesce(removed, 0) AS rows_removed,
       coalesce(changed, 0) AS rows_changed, row_count + rows_added - rows_removed AS row_count
FROM ${warehouse_refresh} LEFT JOIN compared USING (table_name)
