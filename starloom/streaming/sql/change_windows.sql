SELECT time_bucket(INTERVAL 5 MINUTE, changed_at) AS window_start, source_table,
       count(DISTINCT change_id) AS change_count, count(*) - count(DISTINCT change_id) AS redeliveries,
       count(DISTINCT change_id) FILTER (change_type = 'delete') AS delete_count,
       count(DISTINCT change_id) FILTER (landed_at > changed_at + INTERVAL 5 MINUTE) AS late_count,
       max(epoch_us(landed_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
FROM order_changes GROUP BY ALL
