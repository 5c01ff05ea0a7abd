-- The newest version of each incident.
SELECT DISTINCT ON (sys_id) * FROM incident ORDER BY sys_mod_count DESC
