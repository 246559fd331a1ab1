SELECT line_key, site, team, max(msg_time) AS last_seen
FROM current_inventory LEFT JOIN topic_messages ON msg_key = line_key AND msg_time < TIMESTAMP '2025-03-10'
GROUP BY ALL HAVING last_seen IS NULL OR last_seen < TIMESTAMP '2025-03-07'
