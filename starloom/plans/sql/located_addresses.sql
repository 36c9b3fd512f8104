SELECT a.*, c.member_code AS raw_country, s.parent_id AS sales_territory_key,
       (dense_rank() OVER (ORDER BY c.member_code))::INTEGER AS country_key,
       trim(coalesce(c.member_name, ''), ${white_space}) AS country_name,
       trim(c.member_code, ${white_space}) AS country_code,
       trim(coalesce(a.city, ''), ${white_space}) AS city_name
FROM postal_address a
JOIN lookup_member s ON s.list_name = 'state_province' AND s.member_id = a.state_province_id
JOIN lookup_member c ON c.list_name = 'country_region' AND c.member_code = s.country_region_code
