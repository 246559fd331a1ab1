SELECT line_key, source_file, line_no, lookup_payload, main_count, main_payloads FROM enriched
