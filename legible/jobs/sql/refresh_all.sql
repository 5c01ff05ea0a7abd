-- Every table that a refresh writes.
-- uses: stored_tables, required_tables, materialize_mapping, display_table_sizes
SELECT 'metadata' AS stage, table_name, row_count,
    NULL::INT AS resolved_fields, NULL::BIGINT AS label_count
FROM stored_tables WHERE table_name IN ('sys_dictionary', 'sys_db_object')
UNION ALL SELECT 'manifest', 'ingestion_manifest', count(*), NULL, NULL FROM required_tables
UNION ALL SELECT 'ingest', table_name, row_count, NULL, NULL
    FROM required_tables JOIN stored_tables USING (table_name)
UNION ALL SELECT 'mapping', 'display_value_mapping_table', count(*), NULL, NULL
    FROM materialize_mapping
UNION ALL SELECT 'display', table_name || '_display', row_count, resolved_fields, label_count
    FROM display_table_sizes
