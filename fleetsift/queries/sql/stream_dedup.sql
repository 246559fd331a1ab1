SELECT DISTINCT msg_key, msg_time, hex(msg_value) AS value_hex FROM topic_messages
