-- Ten levels of parents; cycles are not cut.
-- uses: known_tables, table_parents
WITH RECURSIVE walk AS (
    SELECT table_name, 0 AS level, table_name AS ancestor FROM known_tables
    UNION ALL
    SELECT w.table_name, w.level + 1, p.parent_table
    FROM walk w JOIN table_parents p ON p.table_name = w.ancestor
    WHERE w.level < 10 AND p.parent_table IS NOT NULL)
SELECT * FROM walk
