-- The mapping rows of the required tables. One that the metadata doesn't know has no label.
-- uses: display_mapping, required_tables, known_tables
SELECT * FROM display_mapping WHERE "table" IN (SELECT table_name FROM required_tables)
UNION ALL
SELECT table_name, false, NULL, false, NULL, false, NULL, NULL
FROM required_tables ANTI JOIN known_tables USING (table_name)
