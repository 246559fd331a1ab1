SELECT host_name, action_register_key_name, action_register_data, event_time AS written_at, event_id
FROM endpoint_events
WHERE event_type IN ('4', '5') AND host_name IS NOT NULL AND event_time IS NOT NULL AND action_register_key_name <> ''
QUALIFY event_type = '4'
    AND row_number() OVER (PARTITION BY host_name, action_register_key_name ORDER BY event_time DESC, event_id DESC) = 1
