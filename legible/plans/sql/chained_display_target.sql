-- Where the smallest link of a flagged reference column points, and that table's label column.
-- uses: label_choices, stored_columns, reference_cells
WITH linked AS (
    SELECT l.table_name, l.element, l.target_table, arg_min(r.linked_table, r.link) AS second_target
    FROM label_choices l
    JOIN stored_columns c ON c.table_name = l.table_name AND c.column_name = l.element
    LEFT JOIN reference_cells r
        ON r.table_name = l.table_name AND r.field = l.element AND r.linked_table IS NOT NULL
    WHERE l.is_flagged AND c.kind = 'struct'
    GROUP BY ALL)
SELECT l.table_name, l.element, l.second_target, s.element AS second_element,
    l.target_table AS declared_target, coalesce(l.second_target = l.target_table, false) AS agrees
FROM linked l LEFT JOIN label_choices s ON s.table_name = l.second_target
