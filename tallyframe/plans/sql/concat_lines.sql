SELECT line_id, file_name, line FROM text_lines
