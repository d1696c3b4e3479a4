WITH p AS (SELECT DISTINCT f[1] AS friend, f[2] AS follower FROM (SELECT line_id, file_name, line_no, line, regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS f FROM edge_lines) e WHERE len(f) >= 2)
SELECT a.follower AS user_a, a.friend AS user_b FROM p a JOIN p b ON a.friend = b.follower AND a.follower = b.friend
WHERE a.follower < a.friend
