-- Every token over all file lines: occurrences and distinct paths holding it.
WITH t AS (
  SELECT path,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM file_lines
)
SELECT w AS word, count(*) AS count, count(DISTINCT path) AS files
FROM t, unnest(toks) u(w)
GROUP BY 1
