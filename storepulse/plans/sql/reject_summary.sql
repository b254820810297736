SELECT source, reason, dt, count(*) AS rejects FROM (
  SELECT 'app_logs' AS source, CASE WHEN NOT is_object THEN 'not_json_object' ELSE 'no_device' END AS reason, log_date AS dt
  FROM parsed WHERE NOT is_object OR mid IS NULL OR mid = ''
  UNION ALL
  SELECT 'order_info', CASE WHEN id IS NULL THEN 'no_id' ELSE 'bad_create_time' END,
         DATE '1970-01-01' + CAST((epoch_us(arrival_ts) // 1000) // 86400000 AS INTEGER)
  FROM order_images
  WHERE id IS NULL OR NOT coalesce(regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                                   AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
  UNION ALL
  SELECT 'order_detail', 'no_id', DATE '1970-01-01' + CAST((epoch_us(arrival_ts) // 1000) // 86400000 AS INTEGER)
  FROM line_images WHERE id IS NULL OR order_id IS NULL
  UNION ALL
  SELECT 'user_info', 'no_id', DATE '1970-01-01' + CAST((epoch_us(arrival_ts) // 1000) // 86400000 AS INTEGER)
  FROM images WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND image['id'] IS NULL
)
GROUP BY ALL
