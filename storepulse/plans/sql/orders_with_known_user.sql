SELECT id, user_id, create_date FROM order_records WHERE user_id IN (SELECT id FROM resolved_users)
