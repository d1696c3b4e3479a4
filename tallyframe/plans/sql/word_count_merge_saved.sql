SELECT word, CAST(sum(n) AS BIGINT) AS occurrences FROM (
  SELECT key AS word, n FROM (SELECT key, CAST(value AS BIGINT) AS n FROM (SELECT *, CASE WHEN len(p) = 2 THEN p[1] END AS key,
    CASE WHEN len(p) = 2 THEN regexp_replace(p[2], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS value
  FROM (SELECT *, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS p FROM saved_outputs WHERE job = 'word_count') a) k
  WHERE key <> '' AND value <> '' AND regexp_full_match(value, '[0-9]+')) s
  UNION ALL SELECT word, occurrences AS n FROM (SELECT word, count(*) AS occurrences FROM (SELECT unnest(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM text_lines) t GROUP BY word) c) u GROUP BY 1
