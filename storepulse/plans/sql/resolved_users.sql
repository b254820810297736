SELECT * FROM resolved_users
