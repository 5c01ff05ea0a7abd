-- The newest version of each ticket, with names.
-- uses: current_tasks
SELECT t.sys_id, t.sys_mod_count, t.number, t.state, t.sys_updated_on,
    o.name AS opened_by, a.name AS assigned_to, g.name AS assignment_group
FROM current_tasks t
LEFT JOIN sys_user o ON o.sys_id = t.opened_by.value
LEFT JOIN sys_user a ON a.sys_id = t.assigned_to.value
LEFT JOIN sys_user_group g ON g.sys_id = t.assignment_group.value
