-- Tickets with the key and the label of each field.
-- uses: shown_values, planned_fields
WITH v AS (
    FROM shown_values SEMI JOIN planned_fields USING (table_name, field) WHERE table_name = 'task')
SELECT t.sys_id, t.sys_mod_count,
    t.opened_by.value AS opened_by, o.shown AS opened_by_display,
    t.assigned_to.value AS assigned_to, a.shown AS assigned_to_display,
    t.assignment_group.value AS assignment_group, g.shown AS assignment_group_display,
    t.cmdb_ci.value AS cmdb_ci, d.shown AS cmdb_ci_display,
    t.company.value AS company, c.shown AS company_display,
    t.parent.value AS parent, p.shown AS parent_display
FROM task t
LEFT JOIN v o ON o.field = 'opened_by' AND o.ref_key = t.opened_by.value
LEFT JOIN v a ON a.field = 'assigned_to' AND a.ref_key = t.assigned_to.value
LEFT JOIN v g ON g.field = 'assignment_group' AND g.ref_key = t.assignment_group.value
LEFT JOIN v d ON d.field = 'cmdb_ci' AND d.ref_key = t.cmdb_ci.value
LEFT JOIN v c ON c.field = 'company' AND c.ref_key = t.company.value
LEFT JOIN v p ON p.field = 'parent' AND p.ref_key = t.parent.value
