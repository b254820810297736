SELECT DATE '1970-01-01' + CAST(start // 86400000 AS INTEGER) AS start_date, count(*) AS accounts, count(viewed) AS viewed, count(carted) AS carted,
       count(ordered) AS ordered, avg((ordered - start) / 3600000.0) AS avg_hours_to_order
FROM (
  SELECT uid, start, viewed, carted,
         (SELECT min(epoch_ms(strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))) FROM order_records o
          WHERE o.user_id = c.uid AND epoch_ms(strptime(o.create_time, '%Y-%m-%d %H:%M:%S')) >= c.carted) AS ordered
  FROM (
    SELECT uid, start, viewed, (SELECT min(e.ts) FROM event_records e WHERE e.uid = v.uid AND e.evid = 'addCart' AND e.ts >= v.viewed) AS carted
    FROM (
      SELECT uid, start, (SELECT min(e.ts) FROM event_records e WHERE e.uid = s.uid AND e.evid = 'clickItem' AND e.ts >= s.start) AS viewed
      FROM (SELECT uid, min(ts) AS start FROM startup_records WHERE uid IS NOT NULL GROUP BY uid) s
    ) v
  ) c
) GROUP BY 1
