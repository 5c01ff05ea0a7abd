-- The faults of each known table.
-- uses: known_tables, table_parents, flagged_display_fields, declarations
WITH own AS (FROM declarations WHERE level = 0 AND is_named)
SELECT table_name, 'unregistered' AS finding, NULL::VARCHAR AS element
    FROM known_tables ANTI JOIN table_parents USING (table_name)
UNION SELECT name, 'registered_twice', NULL
    FROM sys_db_object WHERE name <> '' GROUP BY name HAVING count(*) > 1
UNION SELECT table_name, 'dangling_parent', NULL FROM table_parents WHERE parent_dangles
UNION SELECT table_name, 'several_flags', NULL FROM flagged_display_fields WHERE flag_count > 1
UNION SELECT table_name, 'declared_twice', element FROM own GROUP BY ALL HAVING count(*) > 1
UNION SELECT table_name, 'missing_target', element
    FROM own WHERE field_type = 'reference' AND NOT names_target
UNION SELECT table_name, 'unknown_target', element
    FROM own WHERE names_target AND target_table NOT IN (SELECT table_name FROM table_parents)
