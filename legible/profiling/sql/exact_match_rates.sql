-- What the match-rate estimate approaches.
-- uses: planned_fields, reference_cells, stored_rows
SELECT p.table_name, p.field, p.target_table, count(c.ref_key) AS key_count,
    coalesce(100 * count(r.sys_id) / nullif(count(c.ref_key), 0), 100) AS match_rate
FROM planned_fields p LEFT JOIN reference_cells c USING (table_name, field)
LEFT JOIN stored_rows r ON r.table_name = p.target_table AND r.sys_id = c.ref_key AND r.is_current
GROUP BY ALL
