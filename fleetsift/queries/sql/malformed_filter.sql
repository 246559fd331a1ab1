SELECT source_file, line_no, line_text FROM lines WHERE side = 'main' AND len(tokens) >= 5
