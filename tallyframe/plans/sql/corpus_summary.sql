SELECT (SELECT count(DISTINCT file_name) FROM text_lines) AS files,
       (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM text_lines WHERE len(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) = 0) AS empty_lines,
       (SELECT count(*) FROM (SELECT unnest(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM text_lines) t) AS tokens,
       (SELECT count(DISTINCT word) FROM (SELECT unnest(regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM text_lines) t) AS distinct_words
