SELECT value_hex, count(*) FILTER (in_table) AS table_copies, count(*) FILTER (NOT in_table) AS topic_copies,
       table_copies - topic_copies AS published
FROM (SELECT value_hex, true AS in_table FROM publishable UNION ALL SELECT wire_hex(fields), false FROM topic_events)
GROUP BY value_hex HAVING published > 0
