-- Definitions that the other statements in this folder build on.
WITH RECURSIVE
lines AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS tokens
    FROM (SELECT 'main' AS side, source_file, line_no, line_text FROM main_lines
          UNION ALL SELECT 'lookup', source_file, line_no, line_text FROM lookup_lines
          UNION ALL SELECT 'patch', source_file, line_no, line_text FROM lookup_patches)
),
records AS (
    SELECT side, source_file, line_no, tokens, tokens[1] AS line_key, array_to_string(tokens[2:5], ',') AS payload,
           if(side = 'main', tokens[2], tokens[5]) AS time_text,
           try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') AS lenient_time,
           CASE WHEN strftime(lenient_time, '%Y-%m-%dT%H:%M:%SZ') = time_text AND year(lenient_time) > 0
                THEN lenient_time END AS record_time
    FROM lines
    WHERE NOT starts_with(line_text, 'key') AND len(tokens) >= 5
),
main_records AS (FROM records WHERE side = 'main'),
lookup_records AS (FROM records WHERE side = 'lookup'),
patch_records AS (FROM records WHERE side = 'patch'),
main_lists AS (
    SELECT line_key, count(*) AS main_count, string_agg(payload, ', ' ORDER BY payload) AS main_payloads
    FROM main_records GROUP BY line_key
),
enriched AS (
    SELECT source_file, line_no, line_key, payload AS lookup_payload,
           coalesce(m.main_count, 0) AS main_count, coalesce(m.main_payloads, '') AS main_payloads,
           line_key || ', [' || coalesce(m.main_payloads, '') || '],' || payload AS "row"
    FROM lookup_records LEFT JOIN main_lists m USING (line_key)
),
key_counts AS (
    SELECT line_key, count(*) FILTER (side = 'main') AS main_records,
           count(*) FILTER (side = 'lookup') AS lookup_records
    FROM records WHERE side <> 'patch' GROUP BY line_key
),
inventory AS (
    SELECT line_key, payload, tokens[2] AS site, tokens[3] AS os, tokens[4] AS team, record_time AS valid_from
    FROM lookup_records
),
current_inventory AS (
    FROM inventory
    QUALIFY row_number() OVER (PARTITION BY line_key ORDER BY valid_from DESC NULLS LAST, payload DESC) = 1
),
inventory_versions AS (
    FROM inventory WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_key, valid_from ORDER BY payload DESC) = 1
),
patched_lookup AS (
    SELECT line_key, payload, false AS patched FROM lookup_records ANTI JOIN patch_records USING (line_key)
    UNION ALL
    SELECT line_key, payload, true FROM patch_records
    QUALIFY source_file = max(source_file) OVER (PARTITION BY line_key) AND payload <> '-,-,-,-'
),
-- Each value as hex digits, and once more `unwrapped` if it may stand behind a five-byte schema header.
candidate_values AS (
    SELECT partition_id, msg_offset, false AS unwrapped, hex(msg_value) AS rest FROM topic_messages
    UNION ALL
    SELECT partition_id, msg_offset, true, substr(hex(msg_value), 11) FROM topic_messages
    WHERE starts_with(hex(msg_value), '00')
),
-- Reads a value field by field, until five are read or one has a fault.
reading AS (
    SELECT partition_id, msg_offset, unwrapped, 0 AS field_no, rest, []::VARCHAR[] AS fields,
           CASE WHEN rest IS NULL THEN 'null' WHEN rest = '' THEN 'empty' END AS fault
    FROM candidate_values
    UNION ALL
    SELECT partition_id, msg_offset, unwrapped, field_no + 1, substr(body, digits + 1),
           list_append(fields, substr(body, 1, digits)),
           CASE WHEN prefix = '' THEN if(length(rest) >= 10, 'bad_length', 'truncated')
                WHEN number % 2 = 1 THEN 'bad_length'
                WHEN number > length(body) THEN 'truncated' END
    FROM (SELECT *, substr(rest, length(prefix) + 1) AS body,
                 list_sum([(('0x' || substr(prefix, 2 * i + 1, 2))::BIGINT & 127) << (7 * i)
                           FOR i IN range(length(prefix) // 2)])::BIGINT AS number,
                 least(number, length(rest)) AS digits
          FROM (SELECT *, regexp_extract(rest, '^([89A-F].){0,4}[0-7].') AS prefix
                FROM reading WHERE fault IS NULL AND field_no < 5))
),
-- The pattern cuts hex digits into whole UTF-8 sequences and maximal ill-formed pieces.
decoded AS (
    SELECT partition_id, msg_offset, unwrapped,
           [coalesce(try(decode(unhex(field))), array_to_string(
               [coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN regexp_extract_all(field,
                   '(C[2-9A-F]|D.)[89AB].|(E0[AB].|E[1-9ABCEF][89AB].|ED[89].)([89AB].)?'
                   || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..')], ''))
            FOR field IN fields] AS fields
    FROM reading WHERE field_no = 5 AND fault IS NULL
),
topic_events AS MATERIALIZED (
    SELECT partition_id, msg_offset, msg_time, msg_key, fields,
           fields[1] AS event_type, fields[2] AS action_file_name, fields[3] AS action_file_md5,
           fields[4] AS action_register_key_name, fields[5] AS action_register_data,
           event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999') AS is_alert
    FROM decoded JOIN topic_messages USING (partition_id, msg_offset) WHERE NOT unwrapped
),
host_events AS (FROM topic_events WHERE msg_key IS NOT NULL AND msg_time IS NOT NULL),
uploads AS (
    SELECT *, [event_type, action_file_name, action_file_md5, action_register_key_name, action_register_data] AS fields,
           coalesce(event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999'), false)
               AS is_alert
    FROM endpoint_events
),
distinct_uploads AS (SELECT DISTINCT * FROM uploads),
publishable AS (SELECT *, wire_hex(fields) AS value_hex FROM uploads WHERE list_count(fields) = 5),
current_verdicts AS (
    SELECT file_md5 AS action_file_md5, verdict, decided_at FROM file_verdicts
    QUALIFY row_number() OVER (PARTITION BY file_md5 ORDER BY decided_at DESC, verdict_id DESC) = 1
)
