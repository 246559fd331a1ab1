WITH RECURSIVE alerts AS MATERIALIZED (SELECT msg_key, msg_time FROM host_events WHERE is_alert),
openings AS (
    SELECT msg_key, min(msg_time) AS opened_at FROM alerts GROUP BY msg_key
    UNION ALL
    SELECT msg_key, min(msg_time) FROM openings JOIN alerts USING (msg_key)
    WHERE msg_time >= opened_at + INTERVAL 600 SECOND GROUP BY msg_key
)
SELECT msg_key, opened_at, max(msg_time) AS last_alert_at, count(*) AS alerts
FROM openings JOIN alerts USING (msg_key)
WHERE msg_time >= opened_at AND msg_time < opened_at + INTERVAL 600 SECOND GROUP BY ALL
