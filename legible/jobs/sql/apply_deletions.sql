-- The records that the deletion log removes, and the labels that go with them.
-- uses: stored_rows, table_lineage, reference_cells, planned_fields, label_index, display_mapping
WITH entries AS (
    SELECT declared_on AS table_name, sys_id, deleted_at
    FROM deletion_log JOIN table_lineage USING (table_name)
    UNION SELECT table_name, sys_id, deleted_at FROM deletion_log),
gone AS MATERIALIZED (
    SELECT DISTINCT table_name, sys_id FROM stored_rows JOIN entries USING (table_name, sys_id)
    WHERE is_current AND updated <= deleted_at),
dead AS (
    FROM gone
    UNION
    SELECT c.table_name, c.sys_id
    FROM reference_cells c
    JOIN display_mapping m ON m."table" = c.table_name AND m.element = c.field
    JOIN gone g ON g.table_name = m.reference_table_for_display_value AND g.sys_id = c.ref_key
    WHERE c.is_current)
SELECT table_name, sys_id, 'deleted' AS change, NULL::VARCHAR AS field, NULL::VARCHAR AS old_label
FROM gone
UNION ALL
SELECT c.table_name, c.sys_id, 'cleared', c.field, l.label
FROM reference_cells c
ANTI JOIN gone USING (table_name, sys_id)
JOIN planned_fields p USING (table_name, field)
JOIN dead d ON d.table_name = p.target_table AND d.sys_id = c.ref_key
JOIN label_index l ON l.table_name = d.table_name AND l.sys_id = d.sys_id
WHERE c.is_current AND l.label IS NOT NULL
