SELECT NULL::VARCHAR AS out_key, value_hex FROM publishable
