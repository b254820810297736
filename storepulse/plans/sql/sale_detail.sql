SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age, user_level,
       sku_price, sku_name, dt, tokens
FROM sale_detail
