-- Counts display rows without building them: a base row gives the product of its fields' matches.
-- uses: planned_fields, reference_cells, row_labels
WITH matches AS (
    SELECT c.table_name, c.row_id, c.field, l.label,
        count(*) OVER (PARTITION BY c.row_id, c.field) AS ways
    FROM reference_cells c JOIN planned_fields p USING (table_name, field)
    LEFT JOIN row_labels l ON l.table_name = p.target_table AND l.sys_id = c.ref_key),
copies AS (
    SELECT row_id, product(ways)::BIGINT AS copies
    FROM (SELECT DISTINCT row_id, field, ways FROM matches) GROUP BY row_id)
SELECT table_name, field, label, sum(copies // ways)::BIGINT AS row_count
FROM matches JOIN copies USING (row_id) GROUP BY ALL
