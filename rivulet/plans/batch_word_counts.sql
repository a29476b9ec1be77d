-- Words per 1-second batch of socket lines.
WITH t AS (
  SELECT make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000) AS batch_time,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM socket_lines
)
SELECT batch_time, w AS word, count(*) AS count
FROM t, unnest(toks) u(w)
GROUP BY 1, 2
