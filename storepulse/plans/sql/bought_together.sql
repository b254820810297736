SELECT sku_a, sku_b, a.n AS orders_a, b.n AS orders_b, orders_both, orders_both / a.n AS confidence_ab, orders_both / b.n AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id) FROM order_line_records WHERE sku_id IS NOT NULL) / (a.n * b.n) AS lift
FROM (
  SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(DISTINCT x.order_id) AS orders_both
  FROM order_line_records x JOIN order_line_records y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL
)
JOIN (SELECT sku_id, count(DISTINCT order_id) AS n FROM order_line_records GROUP BY sku_id) a ON a.sku_id = sku_a
JOIN (SELECT sku_id, count(DISTINCT order_id) AS n FROM order_line_records GROUP BY sku_id) b ON b.sku_id = sku_b
