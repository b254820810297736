SELECT user_id, recency_days, orders, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (
  SELECT user_id, datediff('day', max(create_date), DATE '2024-05-15') AS recency_days, count(*) AS orders,
         coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS spend
  FROM order_records WHERE user_id IS NOT NULL GROUP BY user_id
)
