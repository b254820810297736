SELECT order_id, CAST(o AS DOUBLE) AS order_amount, CAST(l AS DOUBLE) AS line_amount, CAST(p AS DOUBLE) AS paid_amount, issues FROM (
  SELECT order_id, o, l, p, list_sort(list_filter([
           CASE WHEN has_order IS NULL THEN 'no_order' END, CASE WHEN has_order AND o IS NULL THEN 'no_amount' END,
           CASE WHEN has_lines IS NULL THEN 'no_lines' END, CASE WHEN o <> l THEN 'lines_differ' END,
           CASE WHEN o <> p THEN 'payment_differs' END], lambda x: x IS NOT NULL)) AS issues
  FROM (SELECT id AS order_id, true AS has_order, CAST(total_amount AS DECIMAL(28, 2)) AS o FROM order_records)
  FULL JOIN (
    SELECT order_id, true AS has_lines, CASE WHEN count(*) = count(a) THEN sum(a) END AS l
    FROM (SELECT order_id, CAST(order_price AS DECIMAL(18, 2)) * sku_num AS a FROM order_line_records) GROUP BY order_id) USING (order_id)
  FULL JOIN (
    SELECT order_id, CASE WHEN count(*) = count(a) THEN sum(a) END AS p
    FROM (
      SELECT image['order_id'] AS order_id, row_number() OVER (PARTITION BY image['id'] ORDER BY seq DESC, row_pos DESC) AS place,
             CASE WHEN regexp_matches(trim(image['total_amount'], E' \t\r\n'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                  THEN CAST(CAST(trim(image['total_amount'], E' \t\r\n') AS DOUBLE) AS DECIMAL(18, 2)) END AS a
      FROM images WHERE table_name = 'payment_info' AND event_type = 'INSERT' AND image['id'] IS NOT NULL AND image['order_id'] IS NOT NULL
    ) WHERE place = 1 GROUP BY order_id) USING (order_id)
) WHERE len(issues) > 0
