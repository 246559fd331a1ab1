SELECT host_name AS out_key, value_hex FROM publishable
