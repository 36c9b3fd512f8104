WITH names AS (
    SELECT lower(city_name) AS city_match, lower(country_code) AS country_match, count(*) AS member_count,
           count(DISTINCT state_province_id) AS state_count, max(geography_key) AS chosen_key,
           arg_max(state_province_id, geography_key) AS chosen_state
    FROM ${geography_members} WHERE city_name != '' GROUP BY ALL HAVING count(*) > 1
)
SELECT names.* EXCLUDE (chosen_state), count(customer_id) AS customer_count,
       count(*) FILTER (state_province_id != chosen_state) AS misplaced_customers
FROM names
LEFT JOIN (FROM sales_customer JOIN ${primary_addresses} USING (person_id)) USING (city_match, country_match)
GROUP BY ALL
