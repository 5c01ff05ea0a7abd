-- Walks down from the top tickets; a ticket that is never reached hangs on a loop.
-- uses: current_tasks
WITH RECURSIVE below AS (
    SELECT t.sys_id, if(t.parent.value IS NULL, 'rooted', 'broken') AS status,
        t.sys_id AS root_id, t.number AS root_number, 0 AS depth
    FROM current_tasks t ANTI JOIN current_tasks p ON p.sys_id = t.parent.value
    UNION ALL
    SELECT t.sys_id, b.status, b.root_id, b.root_number, b.depth + 1
    FROM below b JOIN current_tasks t ON t.parent.value = b.sys_id)
SELECT sys_id, coalesce(status, 'cycle') AS status, root_id, root_number, depth
FROM current_tasks LEFT JOIN below USING (sys_id)
