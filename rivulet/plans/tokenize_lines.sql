-- Tokens of every file line: cut at U+0020 after dropping trailing spaces;
-- an empty line is one empty token, an all-space line has none.
WITH t AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM file_lines
)
SELECT path, line_no, CAST(p AS INTEGER) AS pos, toks[p] AS token
FROM t, range(1, len(toks) + 1) r(p)
