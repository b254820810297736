SELECT create_hour, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM order_records WHERE create_date = DATE '2024-05-07' GROUP BY create_hour
