SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, login_name, user_level, birthday, gender, valid_from, lead(valid_from) OVER w AS valid_to
FROM (
  SELECT *, row_number() OVER v AS place, lag({'a': login_name, 'b': user_level, 'c': birthday, 'd': gender}) OVER v AS before
  FROM (
    SELECT CAST(id AS VARCHAR) AS id, -1 AS seq, 0 AS row_pos, login_name, user_level, strftime(birthday, '%Y-%m-%d') AS birthday, gender,
           NULL::TIMESTAMP AS valid_from FROM user_snapshot
    UNION ALL
    SELECT r.id, r.seq, r.row_pos, r.login_name, r.user_level, r.birthday, r.gender, e.execute_ts
    FROM user_change_records r JOIN entries e USING (seq)
    WHERE NOT EXISTS (
      SELECT 1 FROM user_change_records l JOIN entries f USING (seq)
      WHERE l.id = r.id AND (l.seq, l.row_pos) > (r.seq, r.row_pos) AND f.execute_ts <= e.execute_ts)
  ) WINDOW v AS (PARTITION BY id ORDER BY seq, row_pos)
)
WHERE place = 1 OR {'a': login_name, 'b': user_level, 'c': birthday, 'd': gender} IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY seq, row_pos)
