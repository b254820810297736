SELECT create_date, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       count(*) FILTER (WHERE rn > 1) AS repeat_orders,
       count(DISTINCT CASE WHEN rn > 1 THEN user_id END) AS repeat_buyers
FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN NULL
                 ELSE row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) END AS rn
  FROM order_records
)
GROUP BY create_date
