SELECT source_file, line_no, m.line_key, site, os, team, valid_from
FROM main_records m LEFT JOIN inventory_versions v ON v.line_key = m.line_key AND valid_from <= record_time
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY valid_from DESC) = 1
