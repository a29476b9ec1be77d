-- Blocked-word occurrences per 1-second socket batch and their running total.
WITH l AS (
  SELECT make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000) AS batch_time,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM socket_lines
), b AS (SELECT DISTINCT word FROM blocked_words WHERE word IS NOT NULL),
hits AS (
  SELECT batch_time, count(*) AS n
  FROM l, unnest(toks) u(w)
  WHERE w IN (SELECT word FROM b)
  GROUP BY 1
), per_batch AS (
  SELECT DISTINCT l.batch_time, CAST(coalesce(hits.n, 0) AS BIGINT) AS dropped
  FROM l LEFT JOIN hits USING (batch_time)
)
SELECT batch_time, dropped,
       CAST(sum(dropped) OVER (ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS dropped_total
FROM per_batch
