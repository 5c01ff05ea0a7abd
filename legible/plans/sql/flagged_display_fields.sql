-- The flagged rows in each table's scope.
-- uses: declarations
SELECT table_name, declaration_id, declared_on, element,
    count(*) OVER (PARTITION BY table_name) AS flag_count
FROM declarations WHERE level <= 1 AND display
