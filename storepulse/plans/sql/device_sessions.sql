SELECT s.seq, s.mid, s.uid, s.ts AS start_ts,
       greatest(s.ts, coalesce(max(e.ts), s.ts)) AS end_ts,
       count(e.seq) AS n_events,
       count(e.seq) FILTER (WHERE e.evid = 'coupon') AS coupons,
       count(e.seq) FILTER (WHERE e.evid = 'clickItem') AS clicks
FROM startup_records s
LEFT JOIN (
  SELECT e.seq, e.ts, e.evid, st.seq AS owner
  FROM event_records e ASOF JOIN startup_records st ON e.mid = st.mid AND e.ts >= st.ts
) e ON e.owner = s.seq
GROUP BY s.seq, s.mid, s.uid, s.ts
