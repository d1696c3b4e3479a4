WITH p AS (SELECT DISTINCT f[1] AS friend, f[2] AS follower FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) e WHERE len(f) >= 2),
l AS (SELECT follower AS a, friend AS b FROM p WHERE follower <> friend UNION SELECT friend, follower FROM p WHERE follower <> friend),
c AS (SELECT a AS user_id, count(*) AS contacts FROM l GROUP BY 1),
t AS (SELECT x.a AS user_id, count(*) AS triangles FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT user_id, contacts, coalesce(triangles, 0) AS triangles, CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM c LEFT JOIN t USING (user_id)
