SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS word_pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+') AS w FROM text_lines) t
