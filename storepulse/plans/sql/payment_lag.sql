SELECT create_date, count(*) AS orders, count(lag) AS paid, min(lag) AS min_s, quantile_disc(lag, 0.5) AS p50_s,
       quantile_disc(lag, 0.9) AS p90_s, quantile_disc(lag, 0.99) AS p99_s, max(lag) AS max_s, avg(lag) AS avg_s
FROM (
  SELECT o.create_date, CAST(epoch(p.paid_at) - epoch(strptime(o.create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS lag
  FROM order_records o LEFT JOIN (
    SELECT id, min(try_strptime(t, '%Y-%m-%d %H:%M:%S')) AS paid_at FROM (
      SELECT image['order_id'] AS id, image['callback_time'] AS t FROM images WHERE table_name = 'payment_info' AND event_type = 'INSERT'
      UNION ALL
      SELECT image['id'], image['operate_time'] FROM images
      WHERE table_name = 'order_info' AND event_type = 'UPDATE' AND image['order_status'] = '1002'
    ) GROUP BY id
  ) p USING (id)
) GROUP BY create_date
