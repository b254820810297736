SELECT field, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT field, term, n, row_number() OVER (PARTITION BY field ORDER BY n DESC, CASE WHEN field = 'user_age' THEN CAST(term AS BIGINT) END, term) AS rank
  FROM (
    SELECT 'user_gender' AS field, user_gender AS term, count(*) AS n FROM old_hits WHERE user_gender IS NOT NULL GROUP BY user_gender
    UNION ALL
    SELECT 'user_age', CAST(user_age AS VARCHAR), count(*) FROM old_hits GROUP BY user_age
  )
) WHERE (field = 'user_gender' AND rank <= 2) OR (field = 'user_age' AND rank <= 100)
