SELECT line_key, m.payload AS main_payload, l.payload AS lookup_payload
FROM main_records m JOIN lookup_records l USING (line_key)
