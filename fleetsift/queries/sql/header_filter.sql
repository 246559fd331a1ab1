SELECT source_file, line_no, line_text FROM main_lines WHERE NOT starts_with(line_text, 'key')
