-- Incidents with columns that lie several references away.
-- uses: current_incidents, current_clocks
SELECT i.sys_id, boss.name AS caller_manager, c.name AS caller_company,
    head.name AS ci_group_manager, s.has_breached AS sla_breached
FROM current_incidents i
LEFT JOIN sys_user caller ON caller.sys_id = i.caller_id.value
LEFT JOIN sys_user boss ON boss.sys_id = caller.manager.value
LEFT JOIN core_company c ON c.sys_id = caller.company.value
LEFT JOIN cmdb_ci d ON d.sys_id = i.cmdb_ci.value
LEFT JOIN sys_user_group g ON g.sys_id = d.support_group.value
LEFT JOIN sys_user head ON head.sys_id = g.manager.value
LEFT JOIN current_clocks s ON s.sys_id = i.u_primary_sla.value
