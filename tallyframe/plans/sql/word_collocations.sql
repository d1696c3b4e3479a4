WITH pairs AS (
  SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS occurrences
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM (SELECT regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+') AS w FROM text_lines) t) p
  GROUP BY 1, 2
)
SELECT first_word, second_word, occurrences,
  CAST(occurrences AS DOUBLE) * sum(occurrences) OVER ()
    / sum(occurrences) OVER (PARTITION BY first_word) / sum(occurrences) OVER (PARTITION BY second_word) AS lift
FROM pairs
