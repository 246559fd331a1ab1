WITH changes AS (
    FROM inventory_versions
    QUALIFY lag([site, os, team]) OVER (PARTITION BY line_key ORDER BY valid_from) IS DISTINCT FROM [site, os, team]
)
SELECT line_key, valid_from, lead(valid_from) OVER (PARTITION BY line_key ORDER BY valid_from) AS valid_to,
       site, os, team
FROM changes
