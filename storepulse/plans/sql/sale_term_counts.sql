SELECT 'user_gender' AS field, user_gender AS term, count(*) AS n FROM old_hits WHERE user_gender IS NOT NULL GROUP BY user_gender
UNION ALL
SELECT 'user_age', CAST(user_age AS VARCHAR), count(*) FROM old_hits GROUP BY user_age
