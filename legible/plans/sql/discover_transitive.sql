-- A breadth-first search from the base tables; each step holds its frontier and all it has seen.
-- uses: base_tables, referenced_tables
WITH RECURSIVE search AS (
    SELECT 0 AS hops, list(table_name) AS frontier,
        list_append(list(table_name), 'sys_package') AS seen
    FROM base_tables
    UNION ALL
    SELECT hops + 1, list(DISTINCT target_table), seen || list(DISTINCT target_table)
    FROM (SELECT hops, seen, unnest(frontier) AS table_name FROM search)
    JOIN referenced_tables USING (table_name)
    WHERE NOT list_contains(seen, target_table)
    GROUP BY hops, seen),
reached AS (SELECT unnest(frontier) AS table_name, hops FROM search)
SELECT r.table_name, r.hops, min(p.table_name) AS reached_from
FROM reached r
LEFT JOIN referenced_tables e ON e.target_table = r.table_name
LEFT JOIN reached p ON p.table_name = e.table_name AND p.hops = r.hops - 1
GROUP BY ALL
