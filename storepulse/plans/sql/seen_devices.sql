SELECT DISTINCT log_date, mid FROM startup_records
