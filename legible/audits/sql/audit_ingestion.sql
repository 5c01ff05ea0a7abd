-- The base tables and the excluded one among the ingested tables.
-- uses: base_tables, ingest_tables
SELECT table_name, expected, row_count IS NOT NULL AS is_present, row_count,
    if(expected = 'absent', row_count IS NULL, coalesce(row_count > 0, false)) AS passed
FROM (SELECT table_name, 'present' AS expected FROM base_tables
      UNION ALL SELECT 'sys_package', 'absent')
LEFT JOIN ingest_tables USING (table_name)
