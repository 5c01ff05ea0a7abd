-- The id and number of every ticket row.
SELECT sys_id AS ref_key, number AS label FROM task
