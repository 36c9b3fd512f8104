SELECT country_code, g.country_key AS geography_country_key, count(DISTINCT geography_key) AS geography_rows,
       t.country_key AS territory_country_key, count(DISTINCT t.sales_territory_key) AS territory_rows,
       g.country_key IS NOT DISTINCT FROM t.country_key AS is_conformed
FROM ${dim_geography} g FULL JOIN ${dim_sales_territory} t USING (country_code) GROUP BY ALL
