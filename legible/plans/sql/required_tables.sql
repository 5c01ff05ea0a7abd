-- The discovered tables without the excluded one.
-- uses: discover_tables
SELECT table_name, row_number() OVER (ORDER BY position)::INT AS position, is_base
FROM discover_tables WHERE table_name <> 'sys_package'
