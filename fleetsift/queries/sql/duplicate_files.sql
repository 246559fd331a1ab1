WITH files AS (
    SELECT source_file, count(*) AS records, list_sort(list(line_key || ',' || payload)) AS content
    FROM main_records GROUP BY source_file
)
SELECT source_file, min(source_file) OVER alike AS kept_file, count(*) OVER alike AS copies, records
FROM files WINDOW alike AS (PARTITION BY content) QUALIFY copies > 1
