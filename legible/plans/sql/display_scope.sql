-- Each table and its direct parent.
-- uses: table_lineage
SELECT * FROM table_lineage WHERE level <= 1
