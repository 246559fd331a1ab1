SELECT event_id, host_name, event_time, event_type, action_file_name, action_file_md5,
       action_register_key_name, action_register_data
FROM uploads WHERE is_alert
