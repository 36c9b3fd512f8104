WITH orders AS (
    SELECT ship_method_id, order_date::DATE AS placed, coalesce(ship_date::DATE, 'infinity') AS shipped, sub_total
    FROM sales_order_header WHERE online_order_flag
), days AS (
    SELECT *, unnest((SELECT generate_series(min(placed), max(placed), INTERVAL 1 DAY) FROM orders))::DATE AS full_date
    FROM orders
)
SELECT ship_method_id, full_date, count(*) FILTER (placed = full_date) AS placed_orders,
       count(*) FILTER (placed <= full_date AND full_date < shipped) AS open_orders,
       coalesce(sum(sub_total) FILTER (placed <= full_date AND full_date < shipped), 0) AS open_value
FROM days GROUP BY ship_method_id, full_date
