SELECT o.create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM order_records o LEFT JOIN provinces p ON CAST(p.id AS VARCHAR) = o.province_id
GROUP BY ALL
