-- The label of every current record.
-- uses: display_mapping, stored_columns, stored_rows
WITH own AS MATERIALIZED (
    SELECT r.table_name, r.sys_id, m.element, c.kind, r.doc ->> m.element AS label,
        (r.doc -> m.element) ->> 'value' AS second_key,
        s.table_name AS second_target, s.column_name AS second_column
    FROM display_mapping m
    JOIN stored_columns c ON c.table_name = m."table" AND c.column_name = m.element AND c.is_entity
    JOIN stored_rows r ON r.table_name = m."table" AND r.is_current
    LEFT JOIN stored_columns s ON s.table_name = m.reference_table_for_display_value
        AND s.column_name = m.display_value AND s.kind <> 'struct')
SELECT o.table_name, o.sys_id, o.element AS label_column,
    if(o.kind = 'struct', s.doc ->> o.second_column, o.label) AS label
FROM own o
LEFT JOIN stored_rows s
    ON s.table_name = o.second_target AND s.sys_id = o.second_key AND s.is_current
