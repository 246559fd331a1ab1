SELECT action_file_md5, count(*) AS events, count(DISTINCT host_name) AS hosts,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       first(action_file_name ORDER BY event_time NULLS LAST, event_id) AS first_name
FROM distinct_uploads WHERE action_file_md5 <> '' GROUP BY action_file_md5
