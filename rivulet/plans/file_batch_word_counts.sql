-- Words per 15-second batch of file modification times, every file counted.
WITH t AS (
  SELECT make_timestamp((epoch_us(file_mtime) // 15000000 + 1) * 15000000) AS batch_time,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM file_lines
)
SELECT batch_time, w AS word, count(*) AS count
FROM t, unnest(toks) u(w)
GROUP BY 1, 2
