SELECT source_file, line_no, line_key, record_time AS seen_at, tokens[3] AS file_name, tokens[4] AS file_md5,
       CASE WHEN regexp_full_match(tokens[5], '[0-9]{1,12}') THEN try_cast(tokens[5] AS BIGINT) END AS size_bytes
FROM main_records
