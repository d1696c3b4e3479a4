SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE len(f) = 2) AS two_field, count(*) FILTER (WHERE len(f) = 1) AS one_field,
  count(*) FILTER (WHERE len(f) > 2) AS extra_fields, count(*) FILTER (WHERE len(f) = 0) AS blank,
  count(*) FILTER (WHERE len(f) >= 2 AND f[1] = f[2]) AS self_loops
FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) e GROUP BY 1
