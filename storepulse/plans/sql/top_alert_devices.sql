SELECT CAST(row_number() OVER (ORDER BY alerts DESC, mid) AS INTEGER) AS rank, mid, alerts, first_ts, last_ts
FROM (SELECT mid, count(*) AS alerts, min(ts) AS first_ts, max(ts) AS last_ts FROM alerts GROUP BY mid)
ORDER BY alerts DESC, mid
LIMIT 10
