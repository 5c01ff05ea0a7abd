-- Tickets with the name of their opener.
SELECT t.sys_id, t.sys_mod_count, t.opened_by.value AS opened_by_key, u.name AS opened_by
FROM task t LEFT JOIN sys_user u ON u.sys_id = t.opened_by.value
