SELECT create_date, ch, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gmv
FROM (
  SELECT o.id, o.create_date, o.user_id, o.total_amount, s.ch,
         row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC NULLS LAST, s.seq DESC) AS rn
  FROM order_records o LEFT JOIN startup_records s
    ON s.uid = o.user_id AND s.ts <= epoch_ms(strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))
) WHERE rn = 1 GROUP BY create_date, ch
