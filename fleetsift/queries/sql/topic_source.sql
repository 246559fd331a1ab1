SELECT partition_id, msg_offset, msg_time, msg_key, hex(msg_value) AS value_hex FROM topic_messages
