SELECT b.business_entity_id AS person_id, a.state_province_id,
       nullif(lower(trim(a.city, ${white_space})), '') AS city_match,
       lower(trim(s.country_region_code, ${white_space})) AS country_match
FROM business_entity_address b
JOIN postal_address a USING (address_id)
LEFT JOIN lookup_member s ON s.list_name = 'state_province' AND s.member_id = a.state_province_id
QUALIFY row_number() OVER (PARTITION BY b.business_entity_id ORDER BY b.address_type_id, a.address_id) = 1
