WITH merged AS (
    SELECT raw_country, lower(rtrim(city, ' ')) AS folded, state_province_id, country_key, country_name, country_code,
           sales_territory_key, first(city_name ORDER BY city) AS city_name,
           greatest(count(DISTINCT city), 1) AS spellings
    FROM ${located_addresses} GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY raw_country, folded NULLS FIRST, state_province_id) AS geography_key,
       country_key, country_name, country_code, geography_key AS city_key, city_name, sales_territory_key, spellings
FROM merged
