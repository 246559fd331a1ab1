WITH RECURSIVE links AS (
    SELECT DISTINCT host_name, action_file_md5, CASE verdict WHEN 'malicious' THEN 1 WHEN 'clean' THEN 0 END AS fixed
    FROM endpoint_events LEFT JOIN current_verdicts USING (action_file_md5)
    WHERE host_name <> '' AND action_file_md5 <> ''
), hosts AS (
    SELECT 1 AS step, host_name, avg(coalesce(fixed, 0)) AS risk FROM links GROUP BY host_name
    UNION ALL
    SELECT max(step) + 1, host_name, avg(coalesce(fixed, hash_risk))
    FROM (SELECT step, host_name, fixed, avg(risk) OVER (PARTITION BY action_file_md5) AS hash_risk
          FROM hosts JOIN links USING (host_name) WHERE step < 10)
    GROUP BY host_name
)
SELECT 'host' AS node_kind, host_name AS node, risk FROM hosts WHERE step = 10
UNION ALL
SELECT 'hash', action_file_md5, avg(risk) FROM hosts JOIN links USING (host_name)
WHERE step = 10 AND fixed IS NULL GROUP BY action_file_md5
