-- Each table's own and inherited dictionary rows.
-- uses: table_lineage
SELECT l.*, d.sys_id AS declaration_id, d.element, d.display,
    d.internal_type.value AS field_type, d.reference.value AS target_table,
    d.reference IS NOT NULL AS has_target,
    coalesce(regexp_matches(d.element, '[^[:space:]]'), false) AS is_named,
    coalesce(regexp_matches(d.reference.value, '[^[:space:]]'), false) AS names_target
FROM table_lineage l JOIN sys_dictionary d ON d.name = l.declared_on
