-- The built-in edit distance counts bytes, so the edit is searched for place by place.
WITH spreads AS (
    SELECT action_file_name AS name, count(DISTINCT host_name) AS hosts
    FROM endpoint_events WHERE host_name <> '' AND action_file_name <> '' GROUP BY ALL
), candidates AS (
    SELECT r.name AS rare_name, c.name AS common_name, r.hosts AS rare_hosts, c.hosts AS common_hosts,
           greatest(length(r.name), length(c.name)) AS longer
    FROM spreads r JOIN spreads c ON r.hosts * 10 <= c.hosts AND abs(length(r.name) - length(c.name)) <= 1
)
SELECT DISTINCT rare_name, common_name, rare_hosts, common_hosts
FROM (SELECT *, unnest(range(longer)) AS kept FROM candidates)
WHERE left(rare_name, kept) = left(common_name, kept)
  AND right(rare_name, longer - kept - 1) = right(common_name, longer - kept - 1)
