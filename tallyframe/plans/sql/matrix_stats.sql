SELECT operand, CAST(sum(n) AS BIGINT) AS cells, count(*) AS coordinates,
  count(*) FILTER (WHERE n >= 2) AS repeated_coordinates, CAST(sum(z) AS BIGINT) AS zero_cells,
  min(row_idx) AS min_row, max(row_idx) AS max_row, min(col_idx) AS min_col, max(col_idx) AS max_col,
  sum(s) AS value_sum
FROM (SELECT operand, row_idx, col_idx, count(*) AS n, count(*) FILTER (WHERE value = 0) AS z, sum(value) AS s
      FROM (SELECT line_id, CASE regexp_extract(file_name, '([^/]*)$', 1) WHEN 'M.txt' THEN 'M' ELSE 'N' END AS operand,
    CAST(f[2] AS BIGINT) AS row_idx, CAST(f[3] AS BIGINT) AS col_idx, CAST(f[4] AS DOUBLE) AS value
  FROM (SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN len(f) <> 4 THEN 'field_count'
         WHEN NOT (coalesce(regexp_full_match(f[2], '[0-9]+'), false) AND coalesce(regexp_full_match(f[3], '[0-9]+'), false)) THEN 'bad_index'
         WHEN NOT (coalesce(regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND coalesce(isfinite(TRY_CAST(f[4] AS DOUBLE)), false)) THEN 'bad_value'
    END AS problem
  FROM (SELECT *, string_split(s, '|') AS f FROM (SELECT *, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM cell_lines) a) b) c WHERE problem IS NULL AND regexp_extract(file_name, '([^/]*)$', 1) IN ('M.txt', 'N.txt')) m GROUP BY 1, 2, 3) c GROUP BY 1
