-- The newest version of each service-level clock.
SELECT DISTINCT ON (sys_id) * FROM task_sla ORDER BY sys_mod_count DESC
