SELECT "row", count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT "row", false AS is_new FROM enriched
      UNION ALL
      SELECT line_key || ', [' || coalesce(main_payloads, '') || '],' || payload, true
      FROM patched_lookup LEFT JOIN main_lists USING (line_key))
GROUP BY "row" HAVING old_copies <> new_copies
