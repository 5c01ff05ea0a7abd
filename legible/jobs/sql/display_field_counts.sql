-- The rows and non-null labels of each resolved field.
-- uses: planned_fields, materialize_display_tables
SELECT table_name, field, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(row_count) FILTER (label IS NOT NULL), 0)::BIGINT AS label_count
FROM planned_fields LEFT JOIN materialize_display_tables USING (table_name, field)
GROUP BY ALL
