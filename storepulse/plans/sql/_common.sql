-- Shared definitions for the DuckDB statements of the jobs' results.
-- Views app_logs, db_changes, user_snapshot, provinces and api_requests hold the raw tables.
msgs AS (
  SELECT DISTINCT seq, received_at, body FROM app_logs
),
parsed AS (
  SELECT seq,
         received_at,
         (epoch_us(received_at) // 1000) AS ts,
         DATE '1970-01-01' + CAST((epoch_us(received_at) // 1000) // 86400000 AS INTEGER) AS log_date,
         lpad(CAST(((epoch_us(received_at) // 1000) // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour,
         coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
         json_extract_string(jb, '$.type') AS type,
         json_extract_string(jb, '$.mid') AS mid,
         json_extract_string(jb, '$.uid') AS uid,
         json_extract_string(jb, '$.appid') AS appid,
         json_extract_string(jb, '$.area') AS area,
         json_extract_string(jb, '$.os') AS os,
         json_extract_string(jb, '$.ch') AS ch,
         json_extract_string(jb, '$.vs') AS vs,
         json_extract_string(jb, '$.evid') AS evid,
         json_extract_string(jb, '$.pgid') AS pgid,
         json_extract_string(jb, '$.npgid') AS npgid,
         json_extract_string(jb, '$.itemid') AS itemid
  FROM (SELECT seq, received_at, CASE WHEN json_valid(body) THEN body END AS jb FROM msgs)
),
startup_records AS (
  SELECT seq, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
  FROM parsed WHERE is_object AND type IS NOT DISTINCT FROM 'startup' AND mid IS NOT NULL AND mid <> ''
),
event_records AS (
  SELECT seq, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour
  FROM parsed WHERE is_object AND type IS DISTINCT FROM 'startup' AND mid IS NOT NULL AND mid <> ''
),
first_startups AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM startup_records
  ) WHERE rn = 1
),
entries AS (
  SELECT DISTINCT seq, arrival_ts, execute_ts, database, table_name, entry_type, event_type, rows FROM db_changes
),
images AS (
  SELECT e.seq, e.arrival_ts, e.table_name, e.event_type, u.row_pos - 1 AS row_pos, u.r.after AS after,
         map_from_entries(list_transform(u.r.after, lambda x: {'key': x.name, 'value': x.value})) AS image
  FROM entries e, unnest(e.rows) WITH ORDINALITY AS u(r, row_pos)
  WHERE e.database = 'shop' AND e.entry_type = 'ROWDATA'
),
order_images AS (
  SELECT seq, row_pos, arrival_ts,
         image['id'] AS id, image['province_id'] AS province_id, image['consignee'] AS consignee,
         image['order_comment'] AS order_comment, image['consignee_tel'] AS consignee_tel,
         image['order_status'] AS order_status, image['payment_way'] AS payment_way, image['user_id'] AS user_id,
         image['img_url'] AS img_url, image['total_amount'] AS total_amount, image['expire_time'] AS expire_time,
         image['delivery_address'] AS delivery_address, image['create_time'] AS create_time,
         image['operate_time'] AS operate_time, image['tracking_no'] AS tracking_no,
         image['parent_order_id'] AS parent_order_id, image['out_trade_no'] AS out_trade_no, image['trade_body'] AS trade_body
  FROM images WHERE table_name = 'order_info' AND event_type = 'INSERT'
),
order_records AS (
  SELECT id, province_id, consignee, order_comment,
         CASE WHEN consignee_tel IS NOT NULL THEN '*******' || substr(consignee_tel, 8) END AS consignee_tel,
         order_status, payment_way, user_id, img_url,
         CASE WHEN regexp_matches(trim(total_amount, E' \t\r\n'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(total_amount, E' \t\r\n') AS DOUBLE) END AS total_amount,
         expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
         CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour,
         seq, arrival_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn
    FROM order_images
    WHERE id IS NOT NULL
      AND regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  ) WHERE rn = 1
),
line_images AS (
  SELECT seq, row_pos, arrival_ts, image['id'] AS id, image['order_id'] AS order_id, image['sku_id'] AS sku_id,
         image['sku_name'] AS sku_name, image['img_url'] AS img_url, image['order_price'] AS order_price,
         image['sku_num'] AS sku_num
  FROM images WHERE table_name = 'order_detail' AND event_type = 'INSERT'
),
order_line_records AS (
  SELECT id, order_id, sku_id, sku_name, img_url,
         CASE WHEN regexp_matches(trim(order_price, E' \t\r\n'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(order_price, E' \t\r\n') AS DOUBLE) END AS order_price,
         try_cast(CASE WHEN regexp_matches(trim(sku_num, E' \t\r\n'), '^[+-]?[0-9]+$') THEN trim(sku_num, E' \t\r\n') END AS INTEGER) AS sku_num,
         seq, arrival_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn
    FROM line_images WHERE id IS NOT NULL AND order_id IS NOT NULL
  ) WHERE rn = 1
),
user_change_records AS (
  SELECT seq, CAST(row_pos AS INTEGER) AS row_pos, image['id'] AS id, image['login_name'] AS login_name,
         image['user_level'] AS user_level, image['birthday'] AS birthday, image['gender'] AS gender, arrival_ts
  FROM images
  WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND image['id'] IS NOT NULL
),
user_dimension AS (
  SELECT id, login_name, user_level, birthday, gender, seq, row_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn FROM user_change_records
  ) WHERE rn = 1
),
resolved_users AS (
  SELECT id, login_name, user_level, birthday, gender, 'changes' AS source FROM user_dimension
  UNION ALL
  SELECT CAST(s.id AS VARCHAR), s.login_name, s.user_level, strftime(s.birthday, '%Y-%m-%d'), s.gender, 'snapshot'
  FROM user_snapshot s WHERE CAST(s.id AS VARCHAR) NOT IN (SELECT id FROM user_dimension)
),
order_line_join AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.arrival_ts AS order_arrival_ts, l.arrival_ts AS line_arrival_ts
  FROM order_line_records l JOIN order_records o ON l.order_id = o.id
  WHERE abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 100000000
),
sale_all AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status,
         CAST(strptime(o.create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_time,
         o.user_id, l.sku_id, u.gender AS user_gender,
         coalesce(CAST(trunc(datediff('day', CAST(try_strptime(CASE WHEN regexp_matches(u.birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                                  THEN u.birthday END, '%Y-%m-%d') AS DATE), DATE '2024-05-15') / 365.0) AS INTEGER), 0) AS user_age,
         u.level_ AS user_level, l.order_price AS sku_price, l.sku_name, o.create_date AS dt,
         regexp_extract_all(regexp_replace(lower(coalesce(l.sku_name, '')), '(\p{Han})', ' \1 ', 'g'), '\p{Han}|[\p{L}\p{N}]+') AS tokens
  FROM order_line_records l
  JOIN order_records o ON l.order_id = o.id
  LEFT JOIN (SELECT id, gender, user_level AS level_, birthday FROM resolved_users) u ON o.user_id = u.id
),
sale_detail AS (
  SELECT s.* FROM sale_all s JOIN order_line_join j USING (order_detail_id)
),
window_starts AS (
  SELECT DISTINCT mid, ws FROM (
    SELECT mid, unnest(range((ts // 5000) * 5000 - 295000, (ts // 5000) * 5000 + 1, 5000)) AS ws FROM event_records
  )
),
window_profiles AS (
  SELECT w.mid, w.ws AS window_start, w.ws + 300000 AS window_end,
         list_sort(list_distinct(coalesce(list(e.uid) FILTER (WHERE e.evid = 'coupon'), []))) AS uids,
         list_sort(list_distinct(coalesce(list(e.itemid) FILTER (WHERE e.evid = 'coupon'), []))) AS item_ids,
         list(e.evid ORDER BY e.ts, e.evid NULLS FIRST) AS events,
         coalesce(bool_or(e.evid = 'clickItem'), false) AS clicked,
         count(*) AS n_events
  FROM window_starts w JOIN event_records e ON e.mid = w.mid AND e.ts >= w.ws AND e.ts < w.ws + 300000
  GROUP BY w.mid, w.ws
),
qualifying AS (
  SELECT mid, window_start, window_end, uids, item_ids, events FROM window_profiles
  WHERE NOT clicked AND len(uids) >= 3
),
alerts AS (
  SELECT alert_id, mid, uids, item_ids, events, ts, dt FROM (
    SELECT mid || '-' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, mid, uids, item_ids, events,
           window_end AS ts, DATE '1970-01-01' + CAST(window_end // 86400000 AS INTEGER) AS dt,
           row_number() OVER (PARTITION BY mid, window_end // 60000 ORDER BY window_end DESC) AS rn
    FROM qualifying
  ) WHERE rn = 1
),
old_hits AS (
  SELECT * FROM sale_detail WHERE dt = DATE '2024-05-07' AND list_contains(tokens, 'old')
)
