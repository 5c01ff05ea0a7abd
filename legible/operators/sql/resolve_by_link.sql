-- What each answer rates, looked up in the table that its link names.
-- uses: reference_cells, label_index
SELECT c.sys_id, c.ref_key AS source_key, c.linked_table AS source_table,
    CASE WHEN c.ref_key IS NULL THEN 'no_key'
         WHEN c.linked_table IS NULL
             OR c.linked_table NOT IN (SELECT table_name FROM label_index) THEN 'no_table'
         WHEN l.sys_id IS NULL THEN 'dangling' ELSE 'found' END AS status,
    l.label
FROM reference_cells c
LEFT JOIN label_index l ON l.table_name = c.linked_table AND l.sys_id = c.ref_key
WHERE c.table_name = 'asmt_metric_result' AND c.field = 'source_id' AND c.is_current
