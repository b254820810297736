SELECT unnest([
         {'name': 'under 20', 'pct': y},
         {'name': '20-29', 'pct': floor((100.0 - y - o) * 10 + 0.5) / 10},
         {'name': '30 and over', 'pct': o}
       ], recursive := true)
FROM (
  SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE floor(count(*) FILTER (WHERE user_age < 20) * 1000.0 / count(*) + 0.5) / 10 END AS y,
         CASE WHEN count(*) = 0 THEN 0.0 ELSE floor(count(*) FILTER (WHERE user_age >= 30) * 1000.0 / count(*) + 0.5) / 10 END AS o
  FROM old_hits
)
