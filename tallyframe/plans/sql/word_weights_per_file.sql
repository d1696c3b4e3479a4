WITH counted AS (
  SELECT file_name, word, count(*) AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM text_lines) t
  GROUP BY 1, 2
)
SELECT file_name, word,
  n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counted
