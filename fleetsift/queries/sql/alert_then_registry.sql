SELECT a.partition_id, a.msg_offset, msg_key, count(*) AS writes, min(w.msg_time) AS first_write_at,
       first(w.action_register_key_name ORDER BY w.msg_time, w.action_register_key_name) AS first_key_name
FROM host_events a JOIN host_events w USING (msg_key)
WHERE a.is_alert AND w.event_type = '4' AND w.msg_time > a.msg_time AND w.msg_time <= a.msg_time + INTERVAL 60 SECOND
GROUP BY ALL
