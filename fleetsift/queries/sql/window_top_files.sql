WITH programs AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, msg_time, TIMESTAMP '1970-01-01') AS window_start, action_file_name,
           count(*) AS starts
    FROM topic_events WHERE event_type = '3' AND action_file_name <> '' AND msg_time IS NOT NULL GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY starts DESC, action_file_name)::INT AS place,
       action_file_name, starts
FROM programs QUALIFY place <= 3
