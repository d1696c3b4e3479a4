SELECT regexp_replace(line, '\r$', '') AS line FROM text_lines
