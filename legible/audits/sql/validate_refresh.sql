-- One verdict for each acceptance audit.
-- uses: audit_ingestion, audit_mapping, audit_row_counts, audit_resolved_columns, audit_match_rate
SELECT audit, count(*) AS checked, count(*) FILTER (NOT c.passed) AS failed,
    count(*) FILTER (c.warned) AS warned,
    coalesce(string_agg(DISTINCT table_name, ',' ORDER BY table_name) FILTER (NOT c.passed), '')
        AS failed_tables,
    bool_and(c.passed) AS passed
FROM (
    SELECT 'audit_ingestion' AS audit, table_name, passed, false AS warned FROM audit_ingestion
    UNION ALL SELECT 'audit_mapping', table_name, passed, false FROM audit_mapping
    UNION ALL SELECT 'audit_row_counts', table_name, passed, false FROM audit_row_counts
    UNION ALL SELECT 'audit_resolved_columns', table_name, passed, false FROM audit_resolved_columns
    UNION ALL SELECT 'audit_match_rate', table_name, passed, warned FROM audit_match_rate) c
GROUP BY audit
