SELECT product_id AS product_key, trim(product_number, ' ') AS product_code,
       trim(product_name, ' ') AS product_name, h.*
FROM product LEFT JOIN ${product_hierarchy} h ON subcategory_key = product_subcategory_id
