WITH levels AS (
    SELECT subcategory_key, discount_pctg, count(*) AS line_count, avg(quantity) AS avg_quantity,
           sum(discount_amount::DECIMAL(38, 2) * quantity) AS discount_total,
           sum((transaction_price::DECIMAL(38, 2) - product_cost) * quantity) AS gross_margin
    FROM ${fact_lines} LEFT JOIN ${dim_product} USING (product_key) WHERE quantity > 0 GROUP BY ALL
)
SELECT l.*, l.avg_quantity / z.avg_quantity AS quantity_lift
FROM levels l LEFT JOIN levels z ON z.discount_pctg = 0 AND z.subcategory_key IS NOT DISTINCT FROM l.subcategory_key
