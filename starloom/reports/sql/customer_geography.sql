SELECT c.*, g.city_name, g.country_code, g.country_name, g.sales_territory_key, t.sales_territory_name
FROM ${dim_customer} c
LEFT JOIN ${dim_geography} g USING (geography_key)
LEFT JOIN ${dim_sales_territory} t USING (sales_territory_key)
