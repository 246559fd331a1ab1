WITH keys AS (
    SELECT *, ltrim(translate(trim(line_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0')
                  AS loose
    FROM key_counts
)
SELECT m.line_key AS main_key, l.line_key AS lookup_key, m.main_records, l.lookup_records
FROM keys m JOIN keys l USING (loose)
WHERE loose <> '' AND m.lookup_records = 0 AND l.lookup_records > 0
