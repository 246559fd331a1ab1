SELECT partition_id, msg_offset, fault AS reason, nullif(field_no, 0) AS field_no, hex(msg_value) AS value_hex
FROM reading JOIN topic_messages USING (partition_id, msg_offset)
WHERE fault IS NOT NULL AND NOT unwrapped
