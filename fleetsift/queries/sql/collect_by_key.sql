SELECT line_key, main_count AS payload_count, main_payloads AS payloads FROM main_lists
