SELECT * FROM order_line_join
