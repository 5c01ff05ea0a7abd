-- The discovered tables, then their ancestors.
-- uses: discover_tables, table_ancestors
SELECT table_name, position, if(is_base, 'base', 'target') AS origin FROM discover_tables
UNION ALL
SELECT ancestor,
    ((SELECT count(*) FROM discover_tables)
        + row_number() OVER (ORDER BY min(position * 11 + level)))::INT,
    'ancestor'
FROM discover_tables JOIN table_ancestors USING (table_name)
WHERE ancestor NOT IN (SELECT table_name FROM discover_tables)
GROUP BY ancestor
