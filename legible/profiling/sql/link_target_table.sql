-- References counted by the table that their link names.
-- uses: reference_cells
SELECT table_name, field, linked_table, count(*) AS row_count
FROM reference_cells WHERE is_entity AND is_set GROUP BY ALL
