SELECT product_id AS product_key, trim(coalesce(product_number, ''), ${white_space}) AS product_code,
       trim(coalesce(product_name, ''), ${white_space}) AS product_name, h.*
FROM product LEFT JOIN ${product_hierarchy} h ON subcategory_key = product_subcategory_id
