SELECT d.dt, h.hour,
       coalesce((SELECT count(*) FROM first_startups f WHERE f.log_date = d.dt AND f.log_hour = h.hour), 0) AS active,
       coalesce((SELECT count(*) FROM order_records o WHERE o.create_date = d.dt AND o.create_hour = h.hour), 0) AS orders,
       coalesce((SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) FROM order_records o
                 WHERE o.create_date = d.dt AND o.create_hour = h.hour), 0.0) AS gmv
FROM (SELECT log_date AS dt FROM startup_records UNION SELECT create_date FROM order_records) d,
     (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24)) h
