SELECT log_date, mid, uid, appid, area, os, ch, type, vs, ts, log_hour, seq FROM first_startups
