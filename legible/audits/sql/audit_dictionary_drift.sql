-- Stored columns against declared ones.
-- uses: stored_columns, stored_rows, declarations
WITH stored AS (FROM stored_columns WHERE is_entity),
declared AS (
    SELECT table_name, element AS column_name,
        count(*) FILTER (field_type = 'reference') > 0 AS is_reference
    FROM declarations SEMI JOIN stored USING (table_name) WHERE is_named GROUP BY ALL),
findings AS (
    SELECT table_name, column_name,
        CASE WHEN is_reference IS NULL THEN 'undeclared' WHEN kind IS NULL THEN 'not_stored'
             WHEN is_reference AND kind <> 'struct' THEN 'not_struct'
             WHEN kind = 'struct' AND NOT is_reference THEN 'not_reference' END AS finding
    FROM stored FULL JOIN declared USING (table_name, column_name))
SELECT table_name, column_name, finding,
    CASE WHEN finding <> 'not_stored' THEN count(doc ->> column_name) END AS non_null_count
FROM findings LEFT JOIN stored_rows USING (table_name)
WHERE finding IS NOT NULL GROUP BY table_name, column_name, finding
