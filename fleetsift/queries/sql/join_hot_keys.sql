WITH sizes AS (
    SELECT line_key, max(main_count) AS main_records, count(*) AS lookup_records,
           sum(strlen("row"))::BIGINT AS output_bytes
    FROM enriched GROUP BY line_key
)
SELECT line_key, row_number() OVER (ORDER BY output_bytes DESC, line_key)::INT AS place,
       main_records, lookup_records, output_bytes
FROM sizes QUALIFY place <= 20
