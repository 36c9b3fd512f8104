SELECT order_date_key // 100 AS order_month, count(*) AS line_count, sum(line_revenue) AS fact_revenue,
       coalesce(sum(source.line_total), 0) AS source_total, fact_revenue::DECIMAL(38, 6) - source_total AS difference,
       count(*) - count(source.line_total) AS lines_without_total,
       count(*) FILTER (catalog_price - discount_amount != transaction_price) AS cent_mismatches
FROM ${fact_lines} GROUP BY order_month
