WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT row_no, place, n_words,
           concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own,
                     lead(word, 4) OVER own) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
shingles AS MATERIALIZED (SELECT DISTINCT row_no, shingle FROM runs WHERE place <= greatest(n_words - 4, 1)),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no != b.row_no GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached AS (SELECT row_no, doc_id AS found FROM texts UNION SELECT other, found FROM reached JOIN links ON one = row_no)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM texts
LEFT JOIN sizes USING (row_no)
JOIN (SELECT row_no, min(found) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT one AS row_no, count(*) AS n_links FROM links GROUP BY one) USING (row_no)
