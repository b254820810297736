SELECT 1 AS pos, 'dau' AS id, 'daily active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM startup_records WHERE log_date = DATE '2024-05-07') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', 'new devices',
       CAST((SELECT count(*) FROM (SELECT mid, min(log_date) AS fd FROM startup_records GROUP BY mid) WHERE fd = DATE '2024-05-07') AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', 'order amount',
       (SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) FROM order_records WHERE create_date = DATE '2024-05-07')
