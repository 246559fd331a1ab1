SELECT received_at::DATE AS received_date, field_name, count(*) AS row_count,
       count(*) FILTER (field IS NULL) AS "nulls", count(*) FILTER (field = '') AS empties,
       count(*) FILTER (regexp_matches(field, '[^\x00-\x7F]')) AS non_ascii,
       count(DISTINCT field) AS distinct_values, max(strlen(field)) AS max_bytes,
       count(*) FILTER (list_count(fields) < 5) AS unpublishable
FROM (SELECT received_at, fields, unnest(fields) AS field,
             unnest(['event_type', 'action_file_name', 'action_file_md5', 'action_register_key_name',
                     'action_register_data']) AS field_name
      FROM uploads)
GROUP BY received_date, field_name
