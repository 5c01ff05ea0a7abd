-- Tickets with labels in place of references.
-- uses: shown_values, tenants
WITH v AS (FROM shown_values WHERE table_name = 'task')
SELECT t.* REPLACE (
    o.shown AS opened_by, a.shown AS assigned_to, g.shown AS assignment_group, d.shown AS cmdb_ci,
    c.shown AS company, l.shown AS location, p.shown AS parent, tenant AS sys_domain)
FROM task t
LEFT JOIN v o ON o.field = 'opened_by' AND o.ref_key = t.opened_by.value
LEFT JOIN v a ON a.field = 'assigned_to' AND a.ref_key = t.assigned_to.value
LEFT JOIN v g ON g.field = 'assignment_group' AND g.ref_key = t.assignment_group.value
LEFT JOIN v d ON d.field = 'cmdb_ci' AND d.ref_key = t.cmdb_ci.value
LEFT JOIN v c ON c.field = 'company' AND c.ref_key = t.company.value
LEFT JOIN v l ON l.field = 'location' AND l.ref_key = t.location.value
LEFT JOIN v p ON p.field = 'parent' AND p.ref_key = t.parent.value
LEFT JOIN tenants ON text = t.sys_domain
