-- The kind of value that each planned field shows. It can be a reference again.
-- uses: planned_fields, materialize_mapping, stored_columns
SELECT p.table_name, p.field, c.kind
FROM planned_fields p
JOIN materialize_mapping m ON m."table" = p.target_table
JOIN stored_columns c ON c.table_name = coalesce(m.reference_table_for_display_value, m."table")
    AND c.column_name = m.display_value
