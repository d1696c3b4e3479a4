WITH counted AS (
  SELECT landing_day, word, count(*) AS n
  FROM (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, unnest(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM text_lines) t
  GROUP BY 1, 2
)
SELECT landing_day, word,
  CAST(sum(n) OVER so_far - n AS BIGINT) AS old_occurrences,
  CAST(sum(n) OVER so_far AS BIGINT) AS new_occurrences
FROM counted WINDOW so_far AS (PARTITION BY word ORDER BY landing_day)
