-- The rows, resolved fields and labels of each display table.
-- uses: base_tables, stored_tables, display_field_counts
SELECT table_name, s.row_count AS base_rows, coalesce(max(f.row_count), s.row_count) AS row_count,
    count(f.field)::INT AS resolved_fields, coalesce(sum(f.label_count), 0)::BIGINT AS label_count
FROM base_tables JOIN stored_tables s USING (table_name)
LEFT JOIN display_field_counts f USING (table_name)
GROUP BY table_name, s.row_count
