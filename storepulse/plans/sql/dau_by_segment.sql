SELECT log_date, area, os, ch, vs, count(*) AS devices FROM first_startups GROUP BY ALL
