-- The smallest link that names a table, for each reference column.
-- uses: struct_fields, reference_cells
SELECT table_name, field, count(c.link) AS usable_links, min(c.link) AS link,
    arg_min(c.linked_table, c.link) AS linked_table
FROM struct_fields
LEFT JOIN (FROM reference_cells WHERE linked_table IS NOT NULL) c USING (table_name, field)
GROUP BY ALL
