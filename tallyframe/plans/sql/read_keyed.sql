SELECT line_id, job, key, value,
  CASE WHEN job = 'partial_products' AND len(string_split(key, ',')) = 2 THEN string_split(key, ',')[1] ELSE key END AS key_1,
  CASE WHEN job = 'partial_products' AND len(string_split(key, ',')) = 2 THEN string_split(key, ',')[2] END AS key_2
FROM (SELECT *, CASE WHEN len(p) = 2 THEN p[1] END AS key,
    CASE WHEN len(p) = 2 THEN regexp_replace(p[2], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS value
  FROM (SELECT *, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS p FROM saved_outputs WHERE true) a) k WHERE key <> '' AND value <> ''
