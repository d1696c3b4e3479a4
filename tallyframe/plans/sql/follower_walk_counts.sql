WITH RECURSIVE e AS (SELECT f[2] AS src, f[1] AS dst FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) x WHERE len(f) >= 2),
h1 AS (SELECT dst AS user_id, count(*) AS walks FROM e GROUP BY 1),
h2 AS (SELECT e.dst AS user_id, sum(h1.walks) AS walks FROM e JOIN h1 ON e.src = h1.user_id GROUP BY 1),
h3 AS (SELECT e.dst AS user_id, sum(h2.walks) AS walks FROM e JOIN h2 ON e.src = h2.user_id GROUP BY 1)
SELECT user_id, 1 AS hops, CAST(walks AS BIGINT) AS walks FROM h1
UNION ALL SELECT user_id, 2, CAST(walks AS BIGINT) FROM h2
UNION ALL SELECT user_id, 3, CAST(walks AS BIGINT) FROM h3
