SELECT log_date, count(*) AS parsed,
       count(*) FILTER (WHERE mid IS NULL OR mid = '') AS rejected,
       count(*) FILTER (WHERE mid IS NOT NULL AND mid <> '') AS kept,
       count(DISTINCT CASE WHEN mid IS NOT NULL AND mid <> '' THEN mid END) AS first_startups
FROM parsed WHERE is_object AND type IS NOT DISTINCT FROM 'startup' GROUP BY log_date
