SELECT c.cohort_date, CAST(o.day_offset AS INTEGER) AS day_offset, c.cohort_size,
       (SELECT count(*) FROM (SELECT DISTINCT log_date, mid FROM startup_records) s
         JOIN (SELECT mid, min(log_date) AS cd FROM startup_records GROUP BY mid) m USING (mid)
        WHERE m.cd = c.cohort_date AND s.log_date = c.cohort_date + CAST(o.day_offset AS INTEGER)) AS active
FROM (SELECT cd AS cohort_date, count(*) AS cohort_size FROM (SELECT mid, min(log_date) AS cd FROM startup_records GROUP BY mid) GROUP BY cd) c,
     LATERAL (SELECT unnest(range(0, (SELECT max(log_date) FROM startup_records) - c.cohort_date + 1)) AS day_offset) o
