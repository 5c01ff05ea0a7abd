-- What becomes of each reference in the base tables' scopes.
-- uses: field_obstacles, planned_fields
SELECT o.table_name, o.field, o.target_table,
    coalesce(o.obstacle, if(p.field IS NULL, 'shadowed', 'resolved')) AS status
FROM field_obstacles o LEFT JOIN planned_fields p USING (table_name, field, target_table)
WHERE o.level <= 1
