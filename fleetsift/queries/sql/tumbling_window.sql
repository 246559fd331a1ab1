SELECT event_id, event_type,
       time_bucket(INTERVAL 5 SECOND, coalesce(event_time, received_at), TIMESTAMP '1970-01-01') AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end
FROM endpoint_events
