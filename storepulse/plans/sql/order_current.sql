SELECT id, arg_max({'v': order_status}, k).v AS order_status, arg_max({'v': user_id}, k).v AS user_id, arg_max({'v': payment_way}, k).v AS payment_way,
       arg_max({'v': tracking_no}, k).v AS tracking_no, arg_max({'v': total_amount}, k).v AS total_amount, arg_max(create_date, k) AS create_date,
       max(execute_ts) AS changed_at, min(execute_ts) FILTER (WHERE order_status = '1002') AS paid_at,
       min(execute_ts) FILTER (WHERE order_status = '1003') AS shipped_at, count(*) AS versions
FROM (
  SELECT {'t': e.execute_ts, 's': i.seq, 'p': i.row_pos} AS k, e.execute_ts, image['id'] AS id, image['order_status'] AS order_status,
         image['user_id'] AS user_id, image['payment_way'] AS payment_way, image['tracking_no'] AS tracking_no,
         CASE WHEN regexp_matches(trim(image['total_amount'], E' \t\r\n'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(image['total_amount'], E' \t\r\n') AS DOUBLE) END AS total_amount,
         CAST(try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date
  FROM images i JOIN entries e USING (seq)
  WHERE i.table_name = 'order_info' AND i.event_type IN ('INSERT', 'UPDATE') AND image['id'] IS NOT NULL
    AND regexp_matches(image['create_time'], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
) GROUP BY id
