SELECT CAST(greatest(l.arrival_ts, o.arrival_ts) AS DATE) AS batch_date, o.create_date AS dt, count(*) AS lines,
       count(DISTINCT o.id) AS orders, count(*) FILTER (WHERE o.arrival_ts > l.arrival_ts) AS order_last
FROM order_line_records l JOIN order_records o ON l.order_id = o.id
WHERE abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) > 100000000
GROUP BY ALL
