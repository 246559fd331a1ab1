WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
runs AS MATERIALIZED (
    SELECT row_no, is_item, id, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
),
windows AS (SELECT coalesce(id::VARCHAR, '') AS item, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)),
hit_words AS (
    SELECT row_no, item, unnest(range(place, place + len(run))) AS place
    FROM (SELECT row_no, place, run[1:size] AS run
          FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE NOT is_item)
    JOIN windows USING (run)
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
