SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'matched' WHEN l.id IS NULL THEN 'order_only' ELSE 'line_only' END AS match_state,
       o.arrival_ts AS order_arrival_ts, l.arrival_ts AS line_arrival_ts,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN (epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) / 1e6 END AS gap_s,
       coalesce(o.id IS NOT NULL AND l.id IS NOT NULL AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 100000000, false) AS within_bound
FROM order_records o FULL OUTER JOIN order_line_records l ON l.order_id = o.id
