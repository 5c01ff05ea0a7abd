-- The named columns in each table's scope, with their nearest owner.
-- uses: declarations
SELECT table_name, element, arg_min(declared_on, level) AS declared_on
FROM declarations WHERE level <= 1 AND is_named GROUP BY ALL
