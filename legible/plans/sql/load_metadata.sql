-- The dictionary, flattened, with each table's parent.
-- uses: table_parents
SELECT d.sys_id AS declaration_id, d.name AS table_name, d.element, d.display,
    d.internal_type.value AS field_type, d.reference.value AS target_table,
    p.table_name IS NOT NULL AS is_registered, p.parent_table
FROM sys_dictionary d LEFT JOIN table_parents p ON p.table_name = d.name
