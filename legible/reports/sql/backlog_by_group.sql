-- Open tickets by group name and class.
-- uses: current_tasks
SELECT g.name AS group_name, t.sys_class_name, count(*) AS open_count,
    count(*) - count(u.sys_id) AS unassigned_count, min(t.opened_at) AS oldest_opened_at
FROM current_tasks t
LEFT JOIN sys_user_group g ON g.sys_id = t.assignment_group.value
LEFT JOIN sys_user u ON u.sys_id = t.assigned_to.value
WHERE t.state IN ('new', 'in_progress', 'on_hold') GROUP BY ALL
