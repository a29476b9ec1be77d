-- Per 1-second socket batch: lines, tokens, kept, dropped, distinct kept words.
WITH l AS (
  SELECT make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000) AS batch_time,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM socket_lines
), b AS (SELECT DISTINCT word FROM blocked_words WHERE word IS NOT NULL),
tok AS (
  SELECT batch_time, w, (w IN (SELECT word FROM b)) AS blocked
  FROM l, unnest(toks) u(w)
), per_batch AS (
  SELECT batch_time, count(*) AS tokens,
         count(*) FILTER (WHERE blocked) AS dropped,
         count(DISTINCT w) FILTER (WHERE NOT blocked) AS distinct_kept
  FROM tok GROUP BY 1
), lines AS (SELECT batch_time, count(*) AS lines FROM l GROUP BY 1)
SELECT lines.batch_time, lines.lines,
       coalesce(tokens, 0) AS tokens,
       coalesce(tokens, 0) - coalesce(dropped, 0) AS kept,
       coalesce(dropped, 0) AS dropped,
       coalesce(distinct_kept, 0) AS distinct_kept
FROM lines LEFT JOIN per_batch USING (batch_time)
