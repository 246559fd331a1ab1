SELECT event_id, host_name, event_type, action_file_name, action_file_md5
FROM (SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS blanks FROM distinct_uploads)
WHERE NOT is_alert AND ltrim(trim(event_type, blanks), '0') = '3'
  AND (regexp_matches(trim(action_file_name, blanks), '(^|[/\\])[Bb][Aa][Dd]\.[Ee][Xx][Ee]$')
       OR trim(action_file_md5, blanks) = '99999999')
