SELECT order_detail_id, sku_name, CAST(1 AS INTEGER) AS matched FROM old_hits
