-- Known and stored tables side by side.
-- uses: known_tables, stored_tables, table_parents
SELECT table_name, table_name IN (SELECT table_name FROM table_parents) AS is_registered,
    row_count IS NOT NULL AS is_stored, column_count, row_count
FROM known_tables FULL JOIN stored_tables USING (table_name)
