-- Service-level clocks with labels in place of references.
-- uses: shown_values, tenants
WITH v AS (FROM shown_values WHERE table_name = 'task_sla')
SELECT c.* REPLACE (t.shown AS task, s.shown AS sla, tenant AS sys_domain)
FROM task_sla c
LEFT JOIN v t ON t.field = 'task' AND t.ref_key = c.task.value
LEFT JOIN v s ON s.field = 'sla' AND s.ref_key = c.sla.value
LEFT JOIN tenants ON text = c.sys_domain
