SELECT source_file, line_no, line_key, payload FROM main_records
