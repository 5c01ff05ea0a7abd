-- The table that holds most of each reference column's distinct keys.
-- uses: struct_fields, reference_cells, stored_rows, declarations
WITH keys AS (SELECT DISTINCT table_name, field, ref_key FROM reference_cells),
best AS (
    SELECT k.table_name, k.field, r.table_name AS best_target, count(*) AS matched
    FROM keys k JOIN stored_rows r ON r.sys_id = k.ref_key AND r.is_current
    WHERE r.table_name NOT IN ('sys_db_object', 'sys_dictionary')
    GROUP BY k.table_name, k.field, r.table_name
    QUALIFY row_number() OVER (
        PARTITION BY k.table_name, k.field ORDER BY count(*) DESC, r.table_name) = 1),
sizes AS (
    SELECT table_name, field, count(ref_key) AS distinct_keys
    FROM struct_fields LEFT JOIN keys USING (table_name, field) GROUP BY ALL)
SELECT s.table_name, s.field, distinct_keys, best_target, coalesce(matched, 0) AS matched_keys,
    matched_keys / nullif(distinct_keys, 0) AS coverage,
    EXISTS (FROM declarations d WHERE d.table_name = s.table_name AND d.element = s.field
        AND d.target_table = best_target) AS is_declared
FROM sizes s LEFT JOIN best USING (table_name, field)
