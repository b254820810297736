SELECT DATE '1970-01-01' + CAST((epoch_us(received_at) // 1000) // 86400000 AS INTEGER) AS log_date,
       count(*) AS messages,
       count(*) FILTER (WHERE prev > received_at) AS late,
       coalesce(max(CASE WHEN prev > received_at THEN (epoch_us(prev) - epoch_us(received_at)) / 1e6 END), 0.0) AS max_late_s
FROM (SELECT seq, received_at, max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM msgs)
GROUP BY 1
