SELECT t.dt, t.token, t.order_detail_id, CAST(t.tf AS INTEGER) AS tf, CAST(t.doc_len AS INTEGER) AS doc_len, c.doc_count,
       ln(1 + (d.n - c.doc_count + 0.5) / (c.doc_count + 0.5)) * t.tf * 2.2 / (t.tf + 1.2 * (0.25 + 0.75 * t.doc_len / d.avgdl)) AS weight
FROM (SELECT dt, token, order_detail_id, count(*) AS tf, any_value(len(tokens)) AS doc_len
      FROM (SELECT dt, order_detail_id, tokens, unnest(tokens) AS token FROM sale_detail) GROUP BY dt, token, order_detail_id) t
JOIN (SELECT dt, token, count(DISTINCT order_detail_id) AS doc_count
      FROM (SELECT dt, order_detail_id, unnest(tokens) AS token FROM sale_detail) GROUP BY dt, token) c USING (dt, token)
JOIN (SELECT dt, count(*) AS n, avg(len(tokens)) AS avgdl FROM sale_detail GROUP BY dt) d USING (dt)
