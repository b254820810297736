SELECT order_detail_id, score, row_number() OVER (ORDER BY score DESC, order_detail_id) AS rank FROM (
  SELECT h.order_detail_id,
         round(ln(1 + (st.n - nt.n_t + 0.5) / (nt.n_t + 0.5)) * h.tf * 2.2
               / (h.tf + 1.2 * (0.25 + 0.75 * len(h.tokens) / st.avgdl)), 6) AS score
  FROM (SELECT *, CAST(len(list_filter(tokens, lambda x: x = 'old')) AS DOUBLE) AS tf FROM old_hits) h,
       (SELECT CAST(count(*) AS DOUBLE) AS n, avg(len(tokens)) AS avgdl FROM sale_detail WHERE dt = DATE '2024-05-07') st,
       (SELECT CAST(count(*) AS DOUBLE) AS n_t FROM old_hits) nt
)
