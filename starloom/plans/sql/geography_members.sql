SELECT *, row_number() OVER (ORDER BY raw_country, city NULLS FIRST, state_province_id) AS geography_key
FROM (SELECT DISTINCT * EXCLUDE (address_id, address_line, modified_date) FROM ${located_addresses})
