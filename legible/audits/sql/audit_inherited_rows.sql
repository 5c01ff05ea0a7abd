-- Current incidents against the current tickets of class 'incident'.
-- uses: current_incidents, current_tasks
SELECT sys_id,
    CASE WHEN t.sys_id IS NULL THEN 'missing_in_task'
         WHEN i.sys_id IS NULL THEN 'missing_in_incident' ELSE 'differs' END AS finding,
    CASE WHEN finding = 'differs' THEN concat_ws(',',
        if(i.assigned_to.value IS DISTINCT FROM t.assigned_to.value, 'assigned_to', NULL),
        if(i.assignment_group.value IS DISTINCT FROM t.assignment_group.value,
            'assignment_group', NULL),
        if(i.number IS DISTINCT FROM t.number, 'number', NULL),
        if(i.state IS DISTINCT FROM t.state, 'state', NULL),
        if(i.sys_mod_count <> t.sys_mod_count, 'sys_mod_count', NULL)) END AS differing,
    i.sys_mod_count AS incident_version, t.sys_mod_count AS task_version
FROM current_incidents i
FULL JOIN (FROM current_tasks WHERE sys_class_name = 'incident') t USING (sys_id)
WHERE differing IS DISTINCT FROM ''
