SELECT event_id, host_name, action_file_md5, earlier.verdict AS verdict_then, latest.decided_at
FROM distinct_uploads JOIN current_verdicts latest USING (action_file_md5)
     LEFT JOIN file_verdicts earlier ON file_md5 = action_file_md5 AND earlier.decided_at <= event_time
WHERE latest.verdict = 'malicious' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY earlier.decided_at DESC, verdict_id DESC) = 1
    AND verdict_then IS DISTINCT FROM 'malicious'
