SELECT event_type, min(action_file_name) AS action_file_name, action_file_md5,
       coalesce((epoch_us(window_start) // 1000)::VARCHAR, '') AS action_register_key_name,
       count(*)::VARCHAR AS action_register_data
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') AS window_start FROM topic_events)
GROUP BY window_start, event_type, action_file_md5
