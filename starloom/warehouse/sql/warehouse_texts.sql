-- Every row of every table, as a list of its column names and a list of its values as text.
SELECT 'dim_date' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts
FROM (SELECT * REPLACE (if(is_weekend, 'True', 'False') AS is_weekend) FROM ${dim_date})
UNION ALL SELECT 'dim_order_channel', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_order_channel}
UNION ALL SELECT 'dim_sales_territory', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_sales_territory}
UNION ALL SELECT 'dim_delivery_method', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_delivery_method}
UNION ALL SELECT 'dim_payment_method', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_payment_method}
UNION ALL SELECT 'dim_geography', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_geography}
UNION ALL SELECT 'dim_product', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_product}
UNION ALL SELECT 'dim_customer', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${dim_customer}
UNION ALL SELECT 'fact_online_sales', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM ${fact_online_sales}
