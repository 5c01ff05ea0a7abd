-- The only flagged column in scope, or with no flag the conventional one.
-- uses: flagged_display_fields, fallback_display_field
SELECT f.table_name, true AS is_flagged, f.element, f.declared_on, d.reference.value AS target_table
FROM flagged_display_fields f JOIN sys_dictionary d ON d.sys_id = f.declaration_id
WHERE f.flag_count = 1
UNION ALL
SELECT table_name, false, element, declared_on, NULL
FROM fallback_display_field ANTI JOIN flagged_display_fields USING (table_name)
