WITH names AS (
    SELECT action_file_name, bool_or(trained) AS trained
    FROM (SELECT action_file_name, true AS trained FROM uploads
          UNION ALL SELECT action_file_name, false FROM topic_events)
    WHERE action_file_name <> '' GROUP BY action_file_name
), steps AS (
    SELECT action_file_name, trained, if(i = 0, 'start', substr(action_file_name, i, 1)) AS a,
           if(i = length(action_file_name), 'end', substr(action_file_name, i + 1, 1)) AS b
    FROM (SELECT *, unnest(range(length(action_file_name) + 1)) AS i FROM names)
), chances AS (
    SELECT action_file_name, trained,
           (sum(trained::INT) OVER (PARTITION BY a, b) + 1)
           / (sum(trained::INT) OVER (PARTITION BY a)
              + (SELECT count(DISTINCT a) + 2 FROM steps WHERE trained AND a <> 'start')) AS chance
    FROM steps
)
SELECT partition_id, msg_offset, action_file_name, surprise
FROM topic_events
JOIN (SELECT action_file_name, avg(-log2(chance)) AS surprise FROM chances WHERE NOT trained GROUP BY ALL)
     USING (action_file_name)
