-- Every version of every ticket, with the number that its parent had then.
WITH versions AS MATERIALIZED (SELECT DISTINCT ON (sys_id, sys_mod_count) * FROM task)
SELECT DISTINCT ON (v.sys_id, v.sys_mod_count)
    v.sys_id, v.sys_mod_count, v.sys_updated_on AS valid_from,
    (SELECT arg_min(n.sys_updated_on, n.sys_mod_count) FROM versions n
     WHERE n.sys_id = v.sys_id AND n.sys_mod_count > v.sys_mod_count) AS valid_to,
    v.number, v.state, u.name AS assigned_to, g.name AS assignment_group, p.number AS parent
FROM versions v
LEFT JOIN sys_user u ON u.sys_id = v.assigned_to.value
LEFT JOIN sys_user_group g ON g.sys_id = v.assignment_group.value
LEFT JOIN versions p ON p.sys_id = v.parent.value
ORDER BY if(p.sys_updated_on <= v.sys_updated_on, p.sys_mod_count, NULL) DESC NULLS LAST,
    p.sys_mod_count
