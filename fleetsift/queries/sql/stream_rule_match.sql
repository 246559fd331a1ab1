SELECT partition_id, msg_offset, rule_id,
       CASE WHEN action_file_name LIKE name_pattern AND action_file_md5 LIKE md5_pattern THEN 'both'
            WHEN action_file_name LIKE name_pattern THEN 'name' ELSE 'md5' END AS matched_on
FROM topic_events e JOIN watch_rules r ON action_file_name LIKE name_pattern OR action_file_md5 LIKE md5_pattern
WHERE (r.event_type IS NULL OR r.event_type = e.event_type)
  AND (active_from IS NULL OR msg_time >= active_from) AND (active_to IS NULL OR msg_time < active_to)
