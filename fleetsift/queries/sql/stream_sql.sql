SELECT wire_hex(fields) AS value_hex
FROM (SELECT list_append(fields[1:4], 'redacted') AS fields FROM topic_events
      WHERE event_type IN ('4', '5') AND contains(action_register_key_name, 'Autostart'))
