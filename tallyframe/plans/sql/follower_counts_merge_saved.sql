SELECT user_id, CAST(sum(n) AS BIGINT) AS followers FROM (
  SELECT key AS user_id, n FROM (SELECT key, CAST(value AS BIGINT) AS n FROM (SELECT *, CASE WHEN len(p) = 2 THEN p[1] END AS key,
    CASE WHEN len(p) = 2 THEN regexp_replace(p[2], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS value
  FROM (SELECT *, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS p FROM saved_outputs WHERE job = 'follower_counts') a) k
  WHERE key <> '' AND value <> '' AND regexp_full_match(value, '[0-9]+')) s
  UNION ALL SELECT user_id, followers FROM (SELECT f[1] AS user_id, count(*) AS followers FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) e WHERE len(f) >= 1 GROUP BY 1) c) u GROUP BY 1
