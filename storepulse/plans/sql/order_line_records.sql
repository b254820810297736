SELECT * FROM order_line_records
