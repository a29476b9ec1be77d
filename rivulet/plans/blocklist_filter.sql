-- Directory batch word counts without blocklisted words (exact match).
WITH t AS (
  SELECT make_timestamp((epoch_us(file_mtime) // 15000000 + 1) * 15000000) AS batch_time,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM file_lines
)
SELECT batch_time, w AS word, count(*) AS count
FROM t, unnest(toks) u(w)
WHERE w NOT IN (SELECT word FROM blocked_words WHERE word IS NOT NULL)
GROUP BY 1, 2
