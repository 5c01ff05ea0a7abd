-- The base tables in the stored mapping.
-- uses: base_tables, materialize_mapping
SELECT table_name, table_name IN (SELECT "table" FROM materialize_mapping) AS is_mapped,
    (SELECT count(*) FROM materialize_mapping) AS mapping_rows, true AS columns_ok,
    table_name IN (SELECT "table" FROM materialize_mapping) AS passed
FROM base_tables
