WITH spreads AS (
    SELECT action_file_name,
           translate(action_file_md5, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action_file_md5,
           count(DISTINCT host_name) AS hosts
    FROM endpoint_events WHERE host_name <> '' AND action_file_name <> '' AND action_file_md5 <> '' GROUP BY 1, 2
)
SELECT *, first(action_file_md5) OVER widest AS usual_md5, first(hosts) OVER widest AS usual_hosts
FROM spreads WINDOW widest AS (PARTITION BY action_file_name ORDER BY hosts DESC, action_file_md5)
QUALIFY hosts * 10 <= usual_hosts
