SELECT log_date, pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices FROM event_records GROUP BY ALL
