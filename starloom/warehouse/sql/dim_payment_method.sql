SELECT (row_number() OVER (ORDER BY card_type NULLS FIRST))::INTEGER AS payment_method_key,
       trim(coalesce(card_type, ''), ${white_space}) AS payment_method_name
FROM credit_card GROUP BY card_type
UNION ALL VALUES (0, 'None')
