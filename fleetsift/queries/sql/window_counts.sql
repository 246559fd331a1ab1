SELECT time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') AS window_start, event_type,
       count(*) AS events, count(*) FILTER (is_alert) AS alerts, count(DISTINCT msg_key) AS hosts
FROM topic_events WHERE msg_time IS NOT NULL GROUP BY ALL
