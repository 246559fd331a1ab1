SELECT epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, coalesce(event_time, received_at)))::VARCHAR AS out_key, value_hex
FROM publishable
