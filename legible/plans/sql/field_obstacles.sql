-- For the base tables' references at any level, what stands in the way of resolving them.
-- uses: base_tables, declarations, materialize_mapping, required_tables, stored_columns
WITH ingested AS (FROM stored_columns SEMI JOIN required_tables USING (table_name))
SELECT d.table_name, d.element AS field, d.target_table, min(d.level) AS level,
    CASE WHEN f.kind IS NULL THEN 'field_missing'
         WHEN f.kind <> 'struct' THEN 'not_struct'
         WHEN m."table" IS NULL THEN 'target_unmapped'
         WHEN m.element IS NULL THEN 'no_label_column'
         WHEN t.kind IS NULL THEN 'target_missing'
         WHEN m.reference_table_for_display_value IS NOT NULL AND s.kind IS NULL
             THEN 'second_target_missing' END AS obstacle
FROM base_tables JOIN declarations d USING (table_name)
LEFT JOIN materialize_mapping m ON m."table" = d.target_table
LEFT JOIN ingested f ON f.table_name = d.table_name AND f.column_name = d.element
LEFT JOIN ingested t ON t.table_name = d.target_table AND t.column_name = m.element
LEFT JOIN ingested s
    ON s.table_name = m.reference_table_for_display_value AND s.column_name = m.display_value
WHERE d.has_target
GROUP BY ALL
