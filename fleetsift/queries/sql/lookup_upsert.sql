SELECT line_key, payload, patched FROM patched_lookup
