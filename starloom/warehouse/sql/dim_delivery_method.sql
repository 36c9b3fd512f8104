SELECT member_id AS delivery_method_key, trim(coalesce(member_name, ''), ${white_space}) AS delivery_method_name
FROM lookup_member WHERE list_name = 'ship_method'
