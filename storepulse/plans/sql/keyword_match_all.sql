SELECT order_detail_id, sku_name FROM sale_detail WHERE dt = DATE '2024-05-07' AND list_contains(tokens, 'old')
