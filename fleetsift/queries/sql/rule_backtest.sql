WITH hits AS (
    SELECT rule_id, event_id, host_name, verdict, count(*) OVER (PARTITION BY event_id) AS rules
    FROM distinct_uploads e LEFT JOIN current_verdicts USING (action_file_md5)
         JOIN watch_rules r ON action_file_name LIKE name_pattern OR action_file_md5 LIKE md5_pattern
    WHERE r.event_type IS NULL OR r.event_type = e.event_type
)
SELECT rule_id, count(event_id) AS hits, count(DISTINCT host_name) AS hosts,
       count(*) FILTER (verdict = 'malicious') AS malicious_hits, count(*) FILTER (verdict = 'clean') AS clean_hits,
       count(*) FILTER (rules = 1) AS sole_hits
FROM watch_rules LEFT JOIN hits USING (rule_id) GROUP BY rule_id
