-- The readable tickets counted by tenant; blank tenants count as one.
-- uses: task_display
SELECT CASE WHEN regexp_matches(t.sys_domain, '[^[:space:]]') THEN t.sys_domain END AS domain,
    g.name AS domain_name, count(*) AS row_count, count(DISTINCT t.sys_id) AS ticket_count,
    count(t.assigned_to) AS assigned_count
FROM task_display t LEFT JOIN sys_user_group g ON g.sys_id = t.sys_domain
GROUP BY ALL
