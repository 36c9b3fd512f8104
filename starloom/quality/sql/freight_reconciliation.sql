SELECT order_key, count(*) AS line_count, coalesce(max(source.freight), 0) AS freight, sum(delivery_cost) AS allocated,
       coalesce(allocated, 0)::DECIMAL(38, 4) - freight AS difference,
       if(sum(source.line_total) > 0, 'rounding', 'no_positive_total') AS cause
FROM ${fact_lines} GROUP BY order_key HAVING abs(difference) >= 0.01
