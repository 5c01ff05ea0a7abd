-- Sent questionnaires, with the fields of all ancestors resolved.
-- uses: reference_cells, resolved_fields, row_labels, tenants
WITH v AS (
    SELECT k.field, k.ref_key, if(f.field IS NULL, k.ref_key, l.label) AS shown
    FROM (SELECT DISTINCT table_name, field, ref_key FROM reference_cells) k
    LEFT JOIN resolved_fields f USING (table_name, field)
    LEFT JOIN row_labels l ON l.table_name = f.target_table AND l.sys_id = k.ref_key
    WHERE k.table_name = 'asmt_assessment_instance')
SELECT i.* REPLACE (r.shown AS respondent, t.shown AS task_id, u.shown AS u_reviewer,
    p.shown AS sys_package, tenant AS sys_domain)
FROM asmt_assessment_instance i
LEFT JOIN v r ON r.field = 'respondent' AND r.ref_key = i.respondent.value
LEFT JOIN v t ON t.field = 'task_id' AND t.ref_key = i.task_id.value
LEFT JOIN v u ON u.field = 'u_reviewer' AND u.ref_key = i.u_reviewer.value
LEFT JOIN v p ON p.field = 'sys_package' AND p.ref_key = i.sys_package.value
LEFT JOIN tenants ON text = i.sys_domain
