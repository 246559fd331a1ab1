SELECT line_key, count(*) AS records, count(DISTINCT payload) AS payloads,
       CASE WHEN payloads = 1 THEN 'repeat' WHEN count(DISTINCT tokens[5]) < payloads THEN 'conflict'
            ELSE 'versions' END AS finding
FROM lookup_records GROUP BY line_key HAVING count(*) > 1
