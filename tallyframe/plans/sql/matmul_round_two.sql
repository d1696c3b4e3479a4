SELECT string_split(key, ',')[1] AS row_idx, string_split(key, ',')[2] AS col_idx, sum(CAST(value AS DOUBLE)) AS value
FROM (SELECT *, CASE WHEN len(p) = 2 THEN p[1] END AS key,
    CASE WHEN len(p) = 2 THEN regexp_replace(p[2], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS value
  FROM (SELECT *, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS p FROM saved_outputs WHERE job = 'partial_products') a) k
WHERE key <> '' AND len(string_split(key, ',')) = 2 AND string_split(key, ',')[1] <> '' AND string_split(key, ',')[2] <> ''
  AND coalesce(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND coalesce(isfinite(TRY_CAST(value AS DOUBLE)), false)
GROUP BY 1, 2
