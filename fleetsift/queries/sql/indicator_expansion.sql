WITH RECURSIVE rare AS (
    FROM (SELECT DISTINCT action_file_md5, host_name FROM uploads WHERE host_name IS NOT NULL AND action_file_md5 <> '')
    QUALIFY count(*) OVER (PARTITION BY action_file_md5) <= 5
), reached (host_name, hops, origin) USING KEY (host_name) AS (
    SELECT DISTINCT host_name, 0, host_name FROM uploads WHERE is_alert AND host_name IS NOT NULL
    UNION ALL
    SELECT b.host_name, min(r.hops) + 1, min(r.origin)
    FROM reached r JOIN rare a ON a.host_name = r.host_name JOIN rare b ON b.action_file_md5 = a.action_file_md5
    WHERE b.host_name NOT IN (SELECT host_name FROM recurring.reached) GROUP BY b.host_name
)
SELECT host_name, hops, origin FROM reached
