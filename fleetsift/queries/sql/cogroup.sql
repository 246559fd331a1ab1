SELECT line_key,
       count(*) FILTER (side = 'main') AS main_count,
       count(*) FILTER (side = 'lookup') AS lookup_count,
       coalesce(string_agg(payload, ', ' ORDER BY payload) FILTER (side = 'main'), '') AS main_payloads,
       coalesce(string_agg(payload, ', ' ORDER BY payload) FILTER (side = 'lookup'), '') AS lookup_payloads
FROM records WHERE side <> 'patch' GROUP BY line_key
