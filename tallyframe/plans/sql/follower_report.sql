WITH s AS (SELECT CAST(coalesce(sum(followers), 0) AS BIGINT) AS total_relationships,
       count(*) AS total_users,
       max(followers) AS max_followers, arg_min(user_id, (-followers, user_id)) AS max_user,
       min(followers) AS min_followers, arg_min(user_id, (followers, user_id)) AS min_user
FROM (SELECT f[1] AS user_id, count(*) AS followers FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) e WHERE len(f) >= 1 GROUP BY 1) d)
SELECT 1 AS line_no, 'nb total de relations friend/follower : ' || total_relationships AS line FROM s
UNION ALL SELECT 2, 'nb utilisateurs qui ont au moins un follower : ' || total_users FROM s
UNION ALL SELECT 3, 'nb max de followers par utilisateur : ' || coalesce(CAST(max_followers AS VARCHAR), '0') || ' ; par exemple utilisateur : ' || coalesce(max_user, '') FROM s
UNION ALL SELECT 4, 'nb min de followers par utilisateur : ' || coalesce(CAST(min_followers AS VARCHAR), 'inf') || ' ; par exemple utilisateur : ' || coalesce(min_user, '') FROM s
