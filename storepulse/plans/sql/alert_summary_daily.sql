SELECT dt, count(DISTINCT alert_id) AS alerts, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM (SELECT dt, alert_id, mid, unnest(uids) AS uid FROM alerts)
GROUP BY dt
