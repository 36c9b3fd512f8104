WITH headers AS (FROM order_changes WHERE source_table = 'header'),
opened AS (
    SELECT sales_order_id, min(changed_at) AS opened_at, min(changed_at) + INTERVAL 168 HOUR AS due_at
    FROM headers WHERE change_type = 'insert' AND online_order_flag GROUP BY ALL
), followed AS (
    SELECT *, (
        SELECT min(changed_at) FROM headers h
        WHERE h.sales_order_id = o.sales_order_id AND changed_at >= opened_at
          AND (change_type = 'delete' OR ship_date IS NOT NULL)
    ) AS settled_at
    FROM opened o
)
SELECT * FROM followed
WHERE due_at < (SELECT max(changed_at) FROM headers) AND (settled_at IS NULL OR settled_at > due_at)
