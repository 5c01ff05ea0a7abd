-- Label columns worked out for the metadata before July 2025 and for all of it, and compared.
WITH registry AS (
    SELECT 'old' AS state, * FROM sys_db_object WHERE sys_created_on < TIMESTAMP '2025-07-01'
    UNION ALL SELECT 'new', * FROM sys_db_object),
dictionary AS (
    SELECT 'old' AS state, * FROM sys_dictionary WHERE sys_created_on < TIMESTAMP '2025-07-01'
    UNION ALL SELECT 'new', * FROM sys_dictionary),
scope AS (
    SELECT state, name AS table_name, name FROM registry
    UNION SELECT state, name, name FROM dictionary
    UNION
    SELECT c.state, c.name, p.name
    FROM (SELECT DISTINCT ON (state, name) * FROM registry ORDER BY sys_id) c
    JOIN registry p ON p.state = c.state AND p.sys_id = c.super_class.value),
chosen AS (
    SELECT state, table_name,
        CASE WHEN bool_or(display) THEN min(element) FILTER (display)
             WHEN bool_or(element = 'name') THEN 'name'
             WHEN bool_or(element = 'u_name') THEN 'u_name'
             WHEN bool_or(element = 'number') THEN 'number' END AS element
    FROM scope LEFT JOIN dictionary USING (state, name)
    WHERE table_name <> '' AND name <> ''
    GROUP BY state, table_name HAVING count(*) FILTER (display) <= 1)
SELECT table_name,
    CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'dropped'
         ELSE 'changed' END AS change,
    o.element AS old_element, n.element AS new_element
FROM (FROM chosen WHERE state = 'old') o
FULL JOIN (FROM chosen WHERE state = 'new') n USING (table_name)
WHERE o.state IS NULL OR n.state IS NULL OR o.element IS DISTINCT FROM n.element
