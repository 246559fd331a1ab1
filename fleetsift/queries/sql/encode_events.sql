SELECT value_hex FROM publishable
