WITH flagged AS (
    SELECT *, coalesce(msg_time > lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) + INTERVAL 300 SECOND,
                       true) AS opens
    FROM host_events
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY msg_key ORDER BY msg_time) AS session_no FROM flagged
)
SELECT msg_key, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS events,
       count(*) FILTER (is_alert) AS alerts
FROM numbered GROUP BY msg_key, session_no
