SELECT msg_key, time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') - to_seconds(back) AS window_start,
       count(*) AS alerts, count(DISTINCT action_file_md5) AS hashes
FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM host_events WHERE is_alert)
GROUP BY ALL HAVING alerts >= 3
