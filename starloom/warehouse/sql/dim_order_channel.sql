SELECT DISTINCT if(online_order_flag, 1, 2)::SMALLINT AS order_channel_key,
       if(online_order_flag, 'Online', 'In-Store') AS channel_name
FROM sales_order_header
