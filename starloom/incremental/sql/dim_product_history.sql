WITH states AS (
    SELECT product_id AS product_key, modified_date AS valid_from, struct_pack(
        product_code := trim(coalesce(product_number, ''), ${white_space}),
        product_name := trim(coalesce(product_name, ''), ${white_space}),
        subcategory_key := subcategory_key
    ) AS state
    FROM ${product_states} LEFT JOIN ${product_hierarchy} ON subcategory_key = product_subcategory_id
), versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_key ORDER BY valid_from)
)
SELECT product_key, (row_number() OVER w)::INTEGER AS version_number, state.*, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY product_key ORDER BY valid_from)
