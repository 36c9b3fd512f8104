WITH latest AS (
    SELECT * FROM ${product_states} QUALIFY modified_date = max(modified_date) OVER (PARTITION BY product_id)
)
SELECT new.*, CASE
    WHEN old.product_key IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged'
END AS merge_action
FROM (WITH product AS (FROM latest) FROM ${dim_product}) new
LEFT JOIN ${dim_product} old ON old.product_key = new.product_key
