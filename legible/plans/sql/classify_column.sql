-- Each declared column looked up in its table's stored schema.
-- uses: distinct_elements, stored_columns
SELECT e.table_name, e.element,
    CASE WHEN e.table_name NOT IN (SELECT table_name FROM stored_columns) THEN 'table_missing'
         ELSE coalesce(c.kind, 'column_missing') END AS kind,
    CASE c.kind WHEN 'struct' THEN true WHEN 'string' THEN false END AS is_reference
FROM distinct_elements e
LEFT JOIN stored_columns c ON c.table_name = e.table_name AND c.column_name = e.element
