-- The newest version of each ticket.
SELECT DISTINCT ON (sys_id) * FROM task ORDER BY sys_mod_count DESC
