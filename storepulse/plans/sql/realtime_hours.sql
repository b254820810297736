SELECT h.hour,
       CAST(coalesce((SELECT count(*) FROM first_startups f WHERE f.log_date = DATE '2024-05-07' AND f.log_hour = h.hour), 0) AS DOUBLE) AS today,
       CAST(coalesce((SELECT count(*) FROM first_startups f WHERE f.log_date = DATE '2024-05-06' AND f.log_hour = h.hour), 0) AS DOUBLE) AS yesterday
FROM (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24)) h
