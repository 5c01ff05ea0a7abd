-- The planned references of current records, each with the record it matches, if any.
-- uses: reference_cells, planned_fields, label_index
SELECT c.table_name, c.field, p.target_table, c.ref_key, c.updated,
    l.sys_id IS NOT NULL AS is_found, l.label
FROM reference_cells c JOIN planned_fields p USING (table_name, field)
LEFT JOIN label_index l ON l.table_name = p.target_table AND l.sys_id = c.ref_key
WHERE c.is_current
