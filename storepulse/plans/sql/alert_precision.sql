SELECT CAST(k AS INTEGER) AS threshold, count(a.mid) AS alerted_devices, count(*) FILTER (WHERE seen > dt) AS returned_devices,
       count(*) FILTER (WHERE normal > dt) AS normal_devices, count(*) FILTER (WHERE normal > dt) / nullif(count(a.mid), 0) AS normal_share
FROM range(2, 7) t(k) LEFT JOIN (
  SELECT k AS threshold, mid, DATE '1970-01-01' + CAST(min(window_end) // 86400000 AS INTEGER) AS dt
  FROM window_profiles, range(2, 7) u(k) WHERE NOT clicked AND len(uids) >= k GROUP BY ALL
) a ON a.threshold = k LEFT JOIN (
  SELECT mid, max(log_date) AS seen, max(log_date) FILTER (WHERE accounts = 1) AS normal FROM (
    SELECT mid, log_date, count(DISTINCT uid) AS accounts
    FROM (SELECT mid, log_date, uid FROM startup_records UNION ALL SELECT mid, log_date, uid FROM event_records) GROUP BY ALL
  ) GROUP BY mid
) d ON d.mid = a.mid GROUP BY k
