WITH bounds AS (
    SELECT partition_id, min(msg_offset) FILTER (msg_time >= TIMESTAMP '2025-03-05') AS first_offset,
           min(msg_offset) FILTER (msg_time >= TIMESTAMP '2025-03-07') AS stop_offset
    FROM topic_messages GROUP BY partition_id
)
SELECT partition_id, msg_offset, wire_hex(fields) AS value_hex
FROM topic_events JOIN bounds USING (partition_id)
WHERE is_alert AND msg_offset >= first_offset AND (stop_offset IS NULL OR msg_offset < stop_offset)
