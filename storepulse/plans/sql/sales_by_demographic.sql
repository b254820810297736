SELECT dt, user_gender,
       CASE WHEN user_age < 20 THEN 'under 20' WHEN user_age < 30 THEN '20-29' ELSE '30 and over' END AS age_band,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM sale_detail GROUP BY ALL
