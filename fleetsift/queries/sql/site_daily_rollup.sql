SELECT site, record_time::DATE AS scan_date, count(*) AS records, count(DISTINCT line_key) AS hosts,
       sum(if(regexp_full_match(tokens[5], '[0-9]{1,12}'), try_cast(tokens[5] AS BIGINT), 0))::BIGINT AS size_bytes
FROM main_records LEFT JOIN current_inventory USING (line_key)
GROUP BY site, scan_date
