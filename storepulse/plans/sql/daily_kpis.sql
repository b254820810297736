SELECT dt,
       coalesce((SELECT count(DISTINCT mid) FROM startup_records s WHERE s.log_date = d.dt), 0) AS dau,
       coalesce((SELECT count(*) FROM (SELECT mid, min(log_date) AS fd FROM startup_records GROUP BY mid) f WHERE f.fd = d.dt), 0) AS new_devices,
       coalesce((SELECT count(*) FROM order_records o WHERE o.create_date = d.dt), 0) AS orders,
       (SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) FROM order_records o WHERE o.create_date = d.dt) AS gmv
FROM (SELECT log_date AS dt FROM startup_records UNION SELECT create_date FROM order_records) d
