SELECT s.member_id AS subcategory_key, s.member_name AS subcategory_name,
       c.member_id AS category_key, c.member_name AS category_name
FROM lookup_member s
LEFT JOIN lookup_member c ON c.list_name = 'product_category' AND c.member_id = s.parent_id
WHERE s.list_name = 'product_subcategory'
