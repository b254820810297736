SELECT count(*) AS hits, min(sku_price) AS min_price FROM sale_detail WHERE dt = DATE '2024-05-07' AND list_contains(tokens, 'old')
