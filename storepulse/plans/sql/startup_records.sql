SELECT * FROM startup_records
