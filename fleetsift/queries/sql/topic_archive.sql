SELECT msg_time::DATE AS msg_date, partition_id, count(*) AS messages, count(*) FILTER (msg_key IS NULL) AS keyless,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages GROUP BY msg_date, partition_id
