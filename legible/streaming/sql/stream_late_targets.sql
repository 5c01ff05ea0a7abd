-- The newest version of each clock, with the number of its ticket's newest version.
-- uses: current_clocks, current_tasks
SELECT c.sys_id, c.sys_mod_count, c.task.value AS task_key,
    CASE WHEN c.task.value IS NULL THEN 'no_key' WHEN t.sys_id IS NULL THEN 'waiting'
         ELSE 'resolved' END AS status,
    t.number AS task_number
FROM current_clocks c LEFT JOIN current_tasks t ON t.sys_id = c.task.value
