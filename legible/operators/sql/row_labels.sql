-- The label of every raw row of a mapped table; a second hop can give a row several.
-- A label that is still a reference is shown as its key.
-- uses: materialize_mapping, stored_rows
WITH own AS MATERIALIZED (
    SELECT r.table_name, r.sys_id, r.doc ->> m.element AS label,
        json_type(r.doc -> m.element) <> 'OBJECT' AS is_plain,
        (r.doc -> m.element) ->> 'value' AS second_key,
        m.reference_table_for_display_value AS second_target, m.display_value
    FROM materialize_mapping m JOIN stored_rows r ON r.table_name = m."table")
SELECT o.table_name, o.sys_id,
    if(o.second_target IS NULL, if(o.is_plain, o.label, o.second_key),
       if(json_type(s.doc -> o.display_value) = 'OBJECT',
          (s.doc -> o.display_value) ->> 'value', s.doc ->> o.display_value)) AS label
FROM own o LEFT JOIN stored_rows s ON s.table_name = o.second_target AND s.sys_id = o.second_key
