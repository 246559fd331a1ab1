SELECT side, source_file, line_no,
       CASE WHEN tokens[1] = 'key' THEN 'header' WHEN starts_with(line_text, 'key') THEN 'key_prefix'
            WHEN line_text = '' THEN 'blank' WHEN len(tokens) < 5 THEN 'short' END AS reason,
       line_text
FROM lines WHERE side <> 'patch' AND reason IS NOT NULL
