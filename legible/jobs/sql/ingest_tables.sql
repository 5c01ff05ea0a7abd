-- The required tables, measured where the export holds them.
-- uses: required_tables, stored_tables
SELECT table_name, if(row_count IS NULL, 'absent', 'copied') AS status,
    row_count, id_count, column_count, last_updated
FROM required_tables LEFT JOIN stored_tables USING (table_name)
