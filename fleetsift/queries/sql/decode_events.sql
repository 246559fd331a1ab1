SELECT * EXCLUDE (fields, is_alert) FROM topic_events
