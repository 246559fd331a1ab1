SELECT partition_id, msg_offset,
       CASE WHEN event_type IS NULL THEN 'dead' WHEN is_alert THEN 'alerts'
            WHEN event_type IN ('1', '2', '3') THEN 'files' WHEN event_type IN ('4', '5') THEN 'registry'
            WHEN event_type = '6' THEN 'heartbeats' ELSE 'other' END AS route
FROM topic_messages LEFT JOIN topic_events USING (partition_id, msg_offset)
