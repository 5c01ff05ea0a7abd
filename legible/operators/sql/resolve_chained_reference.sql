-- Incidents with the ticket number of their main clock.
SELECT i.sys_id, i.sys_mod_count, i.u_primary_sla.value AS sla_key, t.number AS u_primary_sla
FROM incident i
LEFT JOIN task_sla s ON s.sys_id = i.u_primary_sla.value
LEFT JOIN task t ON t.sys_id = s.task.value
