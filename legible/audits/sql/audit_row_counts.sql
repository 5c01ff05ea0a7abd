-- The rows of each display table against those of its base table.
-- uses: display_table_sizes
SELECT table_name, true AS display_exists, base_rows, row_count AS display_rows,
    row_count - base_rows AS extra_rows, row_count = base_rows AS passed
FROM display_table_sizes
