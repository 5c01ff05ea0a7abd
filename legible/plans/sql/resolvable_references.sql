-- The distinct fields and targets declared in each table's scope.
-- uses: declarations
SELECT table_name, element AS field, target_table, min(level) AS level
FROM declarations WHERE level <= 1 AND has_target GROUP BY ALL
