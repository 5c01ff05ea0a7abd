-- The declared references that each display table leaves as they are.
-- uses: base_struct_columns
SELECT table_name, count(*)::INT AS struct_columns,
    count(*) FILTER (is_resolved)::INT AS resolved_columns,
    count(*) FILTER (is_declared)::INT AS reference_fields,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (is_declared AND NOT is_resolved), '')
        AS unresolved,
    resolved_columns > 0 AND unresolved = '' AS passed
FROM base_struct_columns GROUP BY table_name
