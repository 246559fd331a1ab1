SELECT partition_id, msg_offset, msg_key, ('0x' || substr(hex(msg_value), 3, 8))::BIGINT AS schema_id,
       wire_hex(fields) AS value_hex,
       fields[1] = '3' AND (fields[2] = 'bad.exe' OR fields[3] = '99999999') AS is_alert
FROM decoded JOIN topic_messages USING (partition_id, msg_offset)
     ANTI JOIN topic_events USING (partition_id, msg_offset)
