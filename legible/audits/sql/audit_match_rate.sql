-- Keys against labels. An unresolved reference is shown once in each copy of its row.
-- uses: base_struct_columns, reference_cells, planned_fields, row_labels, display_field_counts
WITH copies AS (
    SELECT row_id, product(ways)::BIGINT AS copies
    FROM (SELECT c.row_id, c.field, count(*) AS ways
          FROM reference_cells c JOIN planned_fields p USING (table_name, field)
          JOIN row_labels l ON l.table_name = p.target_table AND l.sys_id = c.ref_key
          GROUP BY ALL)
    GROUP BY row_id),
counted AS (
    SELECT table_name, field, count(ref_key) AS key_count,
        coalesce(any_value(label_count), sum(coalesce(copies, 1)) FILTER (is_set), 0)::BIGINT
            AS label_count
    FROM base_struct_columns
    LEFT JOIN reference_cells USING (table_name, field)
    LEFT JOIN display_field_counts USING (table_name, field)
    LEFT JOIN copies USING (row_id)
    WHERE is_declared GROUP BY ALL)
SELECT *, if(key_count = 0, 100, label_count / key_count * 100) AS match_rate,
    match_rate < 50 AS warned, label_count <= key_count AS passed
FROM counted
