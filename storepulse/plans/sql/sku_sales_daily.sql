SELECT dt, sku_id, arg_min(sku_name, order_detail_id) AS sku_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
       min(sku_price) AS min_price, max(sku_price) AS max_price
FROM sale_detail GROUP BY dt, sku_id
