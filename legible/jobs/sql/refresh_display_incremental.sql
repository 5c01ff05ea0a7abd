-- The readable tickets built from all rows, compared with those built before October 2025.
-- uses: current_tasks
WITH earlier AS (
    SELECT DISTINCT ON (sys_id) * FROM task WHERE exported_at < TIMESTAMP '2025-10-01'
    ORDER BY sys_mod_count DESC)
SELECT t.sys_id, t.sys_mod_count, t.number, t.state, u.name AS assigned_to, p.number AS parent,
    CASE WHEN e.sys_id IS NULL THEN 'inserted'
         WHEN e.sys_mod_count < t.sys_mod_count THEN 'updated'
         WHEN ep.number IS DISTINCT FROM p.number THEN 'relabelled' ELSE 'unchanged' END AS change
FROM current_tasks t
LEFT JOIN sys_user u ON u.sys_id = t.assigned_to.value
LEFT JOIN current_tasks p ON p.sys_id = t.parent.value
LEFT JOIN earlier e ON e.sys_id = t.sys_id
LEFT JOIN earlier ep ON ep.sys_id = e.parent.value
