SELECT DATE '2024-05-07' AS create_date, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gmv
FROM order_records WHERE create_date = DATE '2024-05-07'
