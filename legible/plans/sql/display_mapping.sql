-- The label column of every table, with the second target of those that are references.
-- uses: label_choices, stored_columns, chained_display_target
SELECT l.table_name AS "table", l.is_flagged AS display_flag, l.element,
    coalesce(l.declared_on <> l.table_name, false) AS is_display_from_parent,
    CASE WHEN l.declared_on <> l.table_name THEN l.declared_on END AS parent_table,
    CASE WHEN NOT l.is_flagged OR c.kind = 'string' THEN false
         WHEN c.kind = 'struct' THEN true END AS is_display_reference_field,
    t.second_target AS reference_table_for_display_value,
    if(t.second_target IS NULL, l.element, t.second_element) AS display_value
FROM label_choices l
LEFT JOIN stored_columns c ON c.table_name = l.table_name AND c.column_name = l.element
LEFT JOIN chained_display_target t ON t.table_name = l.table_name
