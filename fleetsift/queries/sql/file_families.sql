WITH RECURSIVE pairs AS (
    SELECT DISTINCT action_file_name AS name, action_file_md5 AS hash
    FROM endpoint_events WHERE action_file_name <> '' AND action_file_md5 <> ''
), reachable AS (
    SELECT hash, hash AS relative FROM pairs
    UNION
    SELECT r.hash, b.hash FROM reachable r JOIN pairs a ON a.hash = r.relative JOIN pairs b ON b.name = a.name
), members AS (
    SELECT hash, min(relative) AS family FROM reachable GROUP BY hash
), families AS (
    SELECT family, count(DISTINCT hash) AS family_hashes, count(DISTINCT name) AS family_names
    FROM members JOIN pairs USING (hash) GROUP BY family
)
SELECT hash AS action_file_md5, family, family_hashes, family_names FROM members JOIN families USING (family)
