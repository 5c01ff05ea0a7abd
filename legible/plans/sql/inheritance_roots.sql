-- Parents followed until they end or repeat.
-- uses: known_tables, table_parents
WITH RECURSIVE walk AS (
    SELECT table_name, [table_name] AS path, parent_table AS next
    FROM known_tables LEFT JOIN table_parents USING (table_name)
    UNION ALL
    SELECT w.table_name, list_append(w.path, w.next), p.parent_table
    FROM walk w JOIN table_parents p ON p.table_name = w.next
    WHERE NOT list_contains(w.path, w.next))
SELECT table_name,
    CASE WHEN next = table_name THEN 'in_cycle' WHEN next IS NOT NULL THEN 'below_cycle'
         WHEN len(path) > 11 THEN 'too_deep' ELSE 'ok' END AS status,
    CASE WHEN next IS NULL THEN path[-1] END AS root,
    CASE WHEN next IS NULL THEN len(path) - 1 END::INT AS depth
FROM walk WHERE next IS NULL OR list_contains(path, next)
