SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE problem IS NULL) AS valid,
  count(*) FILTER (WHERE problem IS NULL AND (own IS NULL OR f[1] <> own)) AS other_tag,
  count(*) FILTER (WHERE problem = 'blank') AS blank, count(*) FILTER (WHERE problem = 'field_count') AS field_count,
  count(*) FILTER (WHERE problem = 'bad_index') AS bad_index, count(*) FILTER (WHERE problem = 'bad_value') AS bad_value
FROM (SELECT *, CASE regexp_extract(file_name, '([^/]*)$', 1) WHEN 'M.txt' THEN 'M' WHEN 'N.txt' THEN 'N' END AS own FROM (SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN len(f) <> 4 THEN 'field_count'
         WHEN NOT (coalesce(regexp_full_match(f[2], '[0-9]+'), false) AND coalesce(regexp_full_match(f[3], '[0-9]+'), false)) THEN 'bad_index'
         WHEN NOT (coalesce(regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND coalesce(isfinite(TRY_CAST(f[4] AS DOUBLE)), false)) THEN 'bad_value'
    END AS problem
  FROM (SELECT *, string_split(s, '|') AS f FROM (SELECT *, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM cell_lines) a) b) c) x GROUP BY 1
