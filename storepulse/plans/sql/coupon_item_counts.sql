SELECT log_date, itemid, count(*) AS coupons, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM event_records WHERE evid = 'coupon' GROUP BY ALL
