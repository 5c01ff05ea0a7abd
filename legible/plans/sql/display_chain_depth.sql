-- Flagged references followed until they end or repeat.
-- uses: known_tables, label_choices
WITH RECURSIVE links AS (FROM label_choices WHERE regexp_matches(target_table, '[^[:space:]]')),
walk AS (
    SELECT table_name, [table_name] AS path FROM known_tables
    UNION ALL
    SELECT w.table_name, list_append(w.path, l.target_table)
    FROM walk w JOIN links l ON l.table_name = w.path[-1]
    WHERE NOT list_contains(w.path, l.target_table)),
ends AS (FROM walk WHERE path[-1] NOT IN (SELECT table_name FROM links))
SELECT k.table_name,
    CASE WHEN e.path IS NULL THEN 'cycle' WHEN c.element IS NULL THEN 'no_label'
         ELSE 'labelled' END AS status,
    (len(e.path) - 1)::INT AS hops, e.path[-1] AS final_table, c.element AS final_element
FROM known_tables k
LEFT JOIN ends e USING (table_name)
LEFT JOIN label_choices c ON c.table_name = e.path[-1]
