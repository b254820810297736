SELECT d.log_date, count(f.mid) AS new_devices
FROM (SELECT DISTINCT log_date FROM startup_records) d
LEFT JOIN (SELECT mid, min(log_date) AS first_day FROM startup_records GROUP BY mid) f ON f.first_day = d.log_date
GROUP BY d.log_date
