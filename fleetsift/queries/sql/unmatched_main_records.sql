SELECT source_file, line_no, line_key, payload FROM main_records ANTI JOIN lookup_records USING (line_key)
