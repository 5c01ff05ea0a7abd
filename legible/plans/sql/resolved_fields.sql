-- The nearest usable target of each field. A refresh resolves those of levels 0 and 1.
-- uses: field_obstacles
SELECT table_name, field, target_table, level FROM field_obstacles WHERE obstacle IS NULL
QUALIFY row_number() OVER (PARTITION BY table_name, field ORDER BY level, target_table) = 1
