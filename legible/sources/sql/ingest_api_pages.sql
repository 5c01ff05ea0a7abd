-- What the recorded load gives for each table of the export.
-- uses: whole_pages, api_load_gaps, stored_columns
WITH loaded AS (
    SELECT table_name,
        (SELECT coalesce(sum(records), 0) FROM whole_pages p WHERE p.table_name = t.table_name) AS records,
        (SELECT count(*) FROM api_load_gaps g WHERE g.table_name = t.table_name) AS gaps
    FROM (SELECT DISTINCT table_name FROM api_pages SEMI JOIN stored_columns USING (table_name)) t)
SELECT table_name, table_name || if(gaps > 0, '_partial', '') AS stored_as,
    records::BIGINT AS row_count, 0::BIGINT AS unreadable, gaps
FROM loaded
