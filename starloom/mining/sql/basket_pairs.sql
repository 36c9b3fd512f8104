WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM ${online_baskets})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / a.orders AS confidence,
       pair_orders * (SELECT count(DISTINCT basket) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 3
