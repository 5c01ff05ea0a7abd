-- What a display table shows for each key of each field: its labels, or the key if unresolved.
-- uses: reference_cells, planned_fields, row_labels
SELECT k.table_name, k.field, k.ref_key, if(p.field IS NULL, k.ref_key, l.label) AS shown
FROM (SELECT DISTINCT table_name, field, ref_key FROM reference_cells) k
LEFT JOIN planned_fields p USING (table_name, field)
LEFT JOIN row_labels l ON l.table_name = p.target_table AND l.sys_id = k.ref_key
