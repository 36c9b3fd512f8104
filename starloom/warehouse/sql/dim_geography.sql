SELECT geography_key, country_key, country_name, country_code, geography_key AS city_key, city_name, sales_territory_key
FROM ${geography_members}
