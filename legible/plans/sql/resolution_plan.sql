-- The base tables' references with their target's row of the stored mapping.
-- uses: base_tables, resolvable_references, materialize_mapping
SELECT r.table_name, r.field AS sys_name, r.target_table AS reference_table,
    m.element, m.reference_table_for_display_value, m.display_value
FROM base_tables JOIN resolvable_references r USING (table_name)
JOIN materialize_mapping m ON m."table" = r.target_table
