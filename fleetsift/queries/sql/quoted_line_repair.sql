WITH quoted AS (
    SELECT source_file, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){5,}') AS repaired,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM main_lines WHERE contains(line_text, '"') AND NOT starts_with(line_text, 'key')
)
SELECT source_file, line_no, repaired, if(repaired, fields[1], NULL) AS line_key,
       if(repaired, fields[2], NULL) AS seen_text, if(repaired, fields[3], NULL) AS file_name,
       if(repaired, fields[4], NULL) AS file_md5, if(repaired, fields[5], NULL) AS size_text
FROM quoted
