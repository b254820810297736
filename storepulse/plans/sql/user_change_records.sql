SELECT * FROM user_change_records
