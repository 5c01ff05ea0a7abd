-- The size of each table of the export.
-- uses: stored_columns, stored_rows
SELECT c.table_name, c.column_count, count(r.sys_id) AS row_count,
    count(DISTINCT r.sys_id) AS id_count, max(r.updated) AS last_updated
FROM (SELECT table_name, count(*)::INT AS column_count FROM stored_columns GROUP BY ALL) c
LEFT JOIN stored_rows r USING (table_name)
GROUP BY ALL
