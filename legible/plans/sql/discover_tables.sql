-- The base tables, then their targets, each at its first mention.
-- uses: base_tables, referenced_tables
WITH mentions AS (
    SELECT table_name, place AS turn, true AS is_base FROM base_tables
    UNION ALL
    SELECT target_table,
        (SELECT count(*) FROM base_tables)
            + row_number() OVER (ORDER BY place, level, field NULLS FIRST, target_table),
        false
    FROM base_tables JOIN referenced_tables USING (table_name))
SELECT table_name, row_number() OVER (ORDER BY min(turn))::INT AS position,
    bool_or(is_base) AS is_base
FROM mentions GROUP BY table_name
