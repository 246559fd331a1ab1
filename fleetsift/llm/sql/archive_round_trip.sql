SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM (
    SELECT *, max(page_id) OVER same AS last_id,
           strlen(payload) >= 1000
               AND rank() OVER (same ORDER BY page_id DESC NULLS LAST, url DESC NULLS LAST) > 1 AS is_revisit
    FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages)
    WINDOW same AS (PARTITION BY payload)
)
