WITH numbered AS (
    SELECT line_key, payload, (row_number() OVER (PARTITION BY line_key ORDER BY payload) + 49) // 50 AS chunk_no
    FROM main_records
), chunks AS (
    SELECT line_key, chunk_no, string_agg(payload, ', ' ORDER BY payload) AS payloads FROM numbered GROUP BY ALL
)
SELECT source_file, line_no, coalesce(chunk_no, 1) AS chunk_no, line_key,
       coalesce(payloads, '') AS main_payloads, payload AS lookup_payload
FROM lookup_records LEFT JOIN chunks USING (line_key)
