SELECT partition_id, msg_offset, msg_key, action_file_name, action_file_md5, site, os, team
FROM topic_events LEFT JOIN current_inventory ON line_key = msg_key WHERE is_alert
