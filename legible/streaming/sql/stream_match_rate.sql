-- Keys and labels of each distinct ticket version, by day and field.
WITH versions AS (SELECT DISTINCT ON (sys_id, sys_mod_count) * FROM task),
cells AS (
    SELECT v.sys_updated_on, 'opened_by' AS field, v.opened_by.value AS ref_key, t.name
        FROM versions v LEFT JOIN sys_user t ON t.sys_id = v.opened_by.value
    UNION ALL SELECT v.sys_updated_on, 'assigned_to', v.assigned_to.value, t.name
        FROM versions v LEFT JOIN sys_user t ON t.sys_id = v.assigned_to.value
    UNION ALL SELECT v.sys_updated_on, 'assignment_group', v.assignment_group.value, t.name
        FROM versions v LEFT JOIN sys_user_group t ON t.sys_id = v.assignment_group.value
    UNION ALL SELECT v.sys_updated_on, 'cmdb_ci', v.cmdb_ci.value, t.name
        FROM versions v LEFT JOIN cmdb_ci t ON t.sys_id = v.cmdb_ci.value)
SELECT sys_updated_on::DATE AS update_day, field,
    count(ref_key) AS key_count, count(name) AS label_count,
    if(key_count = 0, 100, label_count / key_count * 100) AS match_rate, match_rate < 50 AS warned
FROM cells GROUP BY update_day, field
