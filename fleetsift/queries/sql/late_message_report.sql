WITH marked AS (
    SELECT partition_id, msg_time,
           time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') + INTERVAL 5 SECOND AS window_end,
           max(msg_time) OVER (PARTITION BY partition_id ORDER BY msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM topic_messages WHERE msg_time IS NOT NULL
)
SELECT partition_id, count(*) AS messages, count(*) FILTER (msg_time < mark) AS out_of_order,
       count(*) FILTER (window_end <= mark) AS late,
       coalesce(max(epoch_us(mark) - epoch_us(msg_time)) FILTER (msg_time < mark), 0) AS max_lag_us
FROM marked GROUP BY partition_id
