SELECT log_hour, count(*) AS n FROM first_startups WHERE log_date = DATE '2024-05-07' GROUP BY log_hour
