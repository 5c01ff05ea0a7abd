-- One row per incident, labelled from the current rows of its targets.
-- uses: current_incidents, reference_cells, planned_fields, label_index, tenants
WITH shown AS (
    SELECT c.sys_id,
        map_from_entries(list((c.field, if(p.field IS NULL, c.ref_key, l.label)))) AS v
    FROM reference_cells c
    LEFT JOIN planned_fields p USING (table_name, field)
    LEFT JOIN label_index l ON l.table_name = p.target_table AND l.sys_id = c.ref_key
    WHERE c.table_name = 'incident' AND c.is_current
    GROUP BY c.sys_id)
SELECT sys_id, sys_mod_count, number, state, v['opened_by'] AS opened_by,
    v['assigned_to'] AS assigned_to, v['assignment_group'] AS assignment_group,
    v['cmdb_ci'] AS cmdb_ci, v['company'] AS company, v['parent'] AS parent,
    v['caller_id'] AS caller_id, v['resolved_by'] AS resolved_by,
    v['u_primary_sla'] AS u_primary_sla, v['u_survey_answer'] AS u_survey_answer,
    tenant AS sys_domain
FROM current_incidents i JOIN shown USING (sys_id) LEFT JOIN tenants ON text = i.sys_domain
