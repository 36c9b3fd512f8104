WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_date)) - 1, 1, 1),
        make_date(year(max(coalesce(ship_date, order_date))) + 1, 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM sales_order_header WHERE online_order_flag
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::SMALLINT AS calendar_year,
       quarter(d)::SMALLINT AS calendar_quarter, month(d)::SMALLINT AS month_number_of_year, monthname(d) AS month_name,
       week(d)::SMALLINT AS week_number_of_year, dayofyear(d)::SMALLINT AS day_number_of_year,
       day(d)::SMALLINT AS day_number_of_month, isodow(d)::SMALLINT AS day_number_of_week,
       dayname(d) AS day_name_of_week, isodow(d) > 5 AS is_weekend
FROM days
