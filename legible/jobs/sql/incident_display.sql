-- Incidents with labels in place of references.
-- uses: shown_values, tenants
WITH v AS (FROM shown_values WHERE table_name = 'incident')
SELECT i.* REPLACE (
    o.shown AS opened_by, a.shown AS assigned_to, g.shown AS assignment_group, d.shown AS cmdb_ci,
    c.shown AS company, l.shown AS location, p.shown AS parent, tenant AS sys_domain,
    k.shown AS caller_id, r.shown AS resolved_by, b.shown AS problem_id, s.shown AS u_primary_sla,
    w.shown AS u_survey_answer, m.shown AS u_import_row, n.shown AS u_vendor)
FROM incident i
LEFT JOIN v o ON o.field = 'opened_by' AND o.ref_key = i.opened_by.value
LEFT JOIN v a ON a.field = 'assigned_to' AND a.ref_key = i.assigned_to.value
LEFT JOIN v g ON g.field = 'assignment_group' AND g.ref_key = i.assignment_group.value
LEFT JOIN v d ON d.field = 'cmdb_ci' AND d.ref_key = i.cmdb_ci.value
LEFT JOIN v c ON c.field = 'company' AND c.ref_key = i.company.value
LEFT JOIN v l ON l.field = 'location' AND l.ref_key = i.location.value
LEFT JOIN v p ON p.field = 'parent' AND p.ref_key = i.parent.value
LEFT JOIN v k ON k.field = 'caller_id' AND k.ref_key = i.caller_id.value
LEFT JOIN v r ON r.field = 'resolved_by' AND r.ref_key = i.resolved_by.value
LEFT JOIN v b ON b.field = 'problem_id' AND b.ref_key = i.problem_id.value
LEFT JOIN v s ON s.field = 'u_primary_sla' AND s.ref_key = i.u_primary_sla.value
LEFT JOIN v w ON w.field = 'u_survey_answer' AND w.ref_key = i.u_survey_answer.value
LEFT JOIN v m ON m.field = 'u_import_row' AND m.ref_key = i.u_import_row.value
LEFT JOIN v n ON n.field = 'u_vendor' AND n.ref_key = i.u_vendor.value
LEFT JOIN tenants ON text = i.sys_domain
