SELECT side, source_file, count(*) AS line_count,
       count(*) FILTER (starts_with(line_text, 'key')) AS dropped_prefix,
       count(*) FILTER (line_key IS NULL AND NOT starts_with(line_text, 'key')) AS dropped_short,
       count(line_key) AS records,
       count(*) FILTER (len(r.tokens) > 5) AS extra_tokens,
       count(*) FILTER (line_key = '') AS empty_keys,
       count(line_key) - count(DISTINCT line_key || ',' || payload) AS repeats
FROM lines LEFT JOIN records r USING (side, source_file, line_no)
WHERE side <> 'patch' GROUP BY side, source_file
