SELECT user_id, CAST(sum(i) AS BIGINT) AS followers, CAST(sum(o) AS BIGINT) AS following FROM (
  SELECT f[1] AS user_id, 1 AS i, 0 AS o FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) a WHERE len(f) >= 1
  UNION ALL SELECT f[2], 0, 1 FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) b WHERE len(f) >= 2) u GROUP BY 1
