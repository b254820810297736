SELECT log_date, mid, count(DISTINCT uid) AS accounts,
       count(DISTINCT CASE WHEN evid = 'coupon' THEN uid END) AS coupon_accounts,
       count(*) FILTER (WHERE evid = 'coupon') AS coupons,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks
FROM (SELECT log_date, mid, uid, NULL AS evid FROM startup_records UNION ALL SELECT log_date, mid, uid, evid FROM event_records)
GROUP BY ALL
