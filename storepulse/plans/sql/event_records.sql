SELECT * FROM event_records
