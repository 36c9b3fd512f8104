WITH RECURSIVE holdings AS (
    SELECT customer_id, 'person ' || person_id AS thing FROM sales_customer
    UNION SELECT customer_id, 'address ' || address_id
    FROM sales_customer JOIN business_entity_address ON business_entity_id = person_id
    JOIN postal_address USING (address_id)
    UNION SELECT customer_id, 'card ' || credit_card_id
    FROM sales_customer JOIN sales_order_header USING (customer_id) JOIN credit_card USING (credit_card_id)
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM holdings a JOIN holdings b USING (thing)
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM sales_customer
    UNION SELECT b, min(origin) FROM reached JOIN links ON a = customer_id WHERE origin < b GROUP BY b
)
SELECT customer_id, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached GROUP BY customer_id
