WITH l AS (
  SELECT file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text,
         ends_with(line, chr(13)) AS has_cr
  FROM log_lines),
h AS (
  SELECT file,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS header,
         starts_with(text, chr(65279)) AS has_bom
  FROM l WHERE line_no = 1),
p AS (SELECT *, lag(text) OVER (PARTITION BY file ORDER BY line_no) AS prev_text FROM
      (SELECT file, line_no, has_cr,
              CASE WHEN line_no = 1 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text
       FROM l))
SELECT p.file, h.header, h.has_bom, bool_or(p.has_cr) AS has_cr,
       count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND text <> '' AND NOT regexp_full_match(text, '^((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*))$')) AS malformed,
       count(*) FILTER (WHERE line_no > 1 AND text = '') AS blank,
       count(*) FILTER (WHERE line_no > 1 AND text <> '' AND text = prev_text) AS repeated
FROM p LEFT JOIN h USING (file)
GROUP BY p.file, h.header, h.has_bom
