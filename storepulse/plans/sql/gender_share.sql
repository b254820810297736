SELECT 'male' AS name, m AS pct FROM (
  SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE floor(count(*) FILTER (WHERE user_gender = 'M') * 1000.0 / count(*) + 0.5) / 10 END AS m
  FROM sale_detail WHERE dt = DATE '2024-05-07' AND list_contains(tokens, 'old'))
UNION ALL
SELECT 'female', floor((100.0 - m) * 10 + 0.5) / 10 FROM (
  SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE floor(count(*) FILTER (WHERE user_gender = 'M') * 1000.0 / count(*) + 0.5) / 10 END AS m
  FROM sale_detail WHERE dt = DATE '2024-05-07' AND list_contains(tokens, 'old'))
