SELECT t.member_id AS sales_territory_key, trim(coalesce(t.member_name, ''), ${white_space}) AS sales_territory_name,
       (dense_rank() OVER (ORDER BY c.member_code))::INTEGER AS country_key,
       trim(coalesce(c.member_name, ''), ${white_space}) AS country_name,
       trim(c.member_code, ${white_space}) AS country_code
FROM lookup_member t JOIN lookup_member c ON c.member_code = t.country_region_code
WHERE t.list_name = 'sales_territory' AND c.list_name = 'country_region'
