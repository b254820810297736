SELECT log_date, log_hour, evid, count(*) AS events, count(DISTINCT mid) AS devices FROM event_records GROUP BY ALL
