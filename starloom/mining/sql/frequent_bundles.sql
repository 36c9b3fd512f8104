WITH RECURSIVE items AS (SELECT *, count(DISTINCT basket) OVER () AS n FROM ${online_baskets}),
occurrences AS (
    SELECT basket, [item] AS itemset, n FROM items
    UNION ALL
    SELECT o.basket, list_append(itemset, item), o.n
    FROM occurrences o JOIN items i ON i.basket = o.basket AND item > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, item) >= greatest(10, o.n / 10000)
)
SELECT array_to_string(itemset, ',') AS bundle, len(itemset)::INTEGER AS bundle_size, count(*) AS order_count,
       count(*) / n AS support
FROM occurrences WHERE len(itemset) > 1 GROUP BY itemset, n
