-- The required tables as orders for ingestion.
-- uses: required_tables
SELECT table_name AS source_table, position, 'default' AS source_schema,
    'spark_catalog' AS destination_catalog, 'default' AS destination_schema
FROM required_tables
