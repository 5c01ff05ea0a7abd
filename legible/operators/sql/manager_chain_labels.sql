-- Each user's managers, one step at a time, until they end or repeat.
WITH RECURSIVE walk AS (
    SELECT sys_id, [sys_id] AS met, name, manager.value AS next FROM sys_user
    UNION ALL
    SELECT w.sys_id, list_append(w.met, m.sys_id), m.name, m.manager.value
    FROM walk w JOIN sys_user m ON m.sys_id = w.next
    WHERE NOT list_contains(w.met, m.sys_id))
SELECT sys_id, (len(met) - 1)::INT AS level, met[-1] AS manager_id, name AS manager_name,
    len(met) = max(len(met)) OVER (PARTITION BY sys_id) AS is_last
FROM walk WHERE len(met) > 1
