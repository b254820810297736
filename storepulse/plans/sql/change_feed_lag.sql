SELECT DATE '1970-01-01' + CAST((epoch_us(arrival_ts) // 1000) // 86400000 AS INTEGER) AS arrival_date, database, table_name,
       count(*) AS entries, sum(len(rows)) AS changed_rows,
       avg((epoch_us(arrival_ts) - epoch_us(execute_ts)) / 1e6) AS avg_lag_s,
       max((epoch_us(arrival_ts) - epoch_us(execute_ts)) / 1e6) AS max_lag_s
FROM entries WHERE entry_type = 'ROWDATA' GROUP BY ALL
