WITH moments AS (
    SELECT product_id, start_date AS t FROM product_cost_history
    UNION SELECT product_id, end_date + INTERVAL 1 MICROSECOND FROM product_cost_history WHERE end_date IS NOT NULL
), states AS (
    SELECT m.product_id, t, struct_pack(covered := start_date IS NOT NULL, standard_cost := standard_cost) AS state
    FROM moments m LEFT JOIN product_cost_history v
      ON v.product_id = m.product_id AND t BETWEEN start_date AND coalesce(end_date, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY m.product_id, t ORDER BY start_date DESC, standard_cost DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY t)
)
SELECT product_id, t AS valid_from,
       lead(t) OVER (PARTITION BY product_id ORDER BY t) - INTERVAL 1 MICROSECOND AS valid_to, state.standard_cost
FROM changes QUALIFY state.covered
