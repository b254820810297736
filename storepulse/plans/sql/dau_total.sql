SELECT DATE '2024-05-07' AS log_date, count(DISTINCT mid) AS dau FROM startup_records WHERE log_date = DATE '2024-05-07'
