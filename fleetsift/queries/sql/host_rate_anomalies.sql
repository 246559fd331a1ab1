WITH hours AS (
    SELECT msg_key, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages
    FROM topic_messages WHERE msg_key IS NOT NULL AND msg_time IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, median(messages::DOUBLE) OVER host AS usual
    FROM hours WINDOW host AS (PARTITION BY msg_key) QUALIFY count(*) OVER host >= 4
)
SELECT *, median(abs(messages - usual)) OVER (PARTITION BY msg_key) AS deviation
FROM centred QUALIFY messages > usual + 5 * greatest(deviation, 1)
