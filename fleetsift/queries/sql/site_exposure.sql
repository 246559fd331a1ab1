WITH malicious AS (SELECT action_file_md5 FROM current_verdicts WHERE verdict = 'malicious'),
hosts AS (
    SELECT site, line_key IN (SELECT line_key FROM main_records WHERE tokens[4] IN (FROM malicious)) AS holds,
           line_key IN (SELECT msg_key FROM topic_events
                        WHERE event_type = '3' AND action_file_md5 IN (FROM malicious)) AS runs
    FROM current_inventory
)
SELECT site, count(*) AS hosts, count(*) FILTER (holds) AS holding, count(*) FILTER (runs) AS running,
       count(*) FILTER (holds OR runs) AS exposed
FROM hosts GROUP BY site
