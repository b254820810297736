SELECT * FROM order_records
