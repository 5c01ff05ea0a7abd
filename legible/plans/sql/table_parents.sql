-- The parent of each registered table, by its registry row with the smallest id.
SELECT c.name AS table_name, nullif(p.name, '') AS parent_table,
    c.super_class.value <> '' AND p.sys_id IS NULL AS parent_dangles
FROM sys_db_object c LEFT JOIN sys_db_object p ON p.sys_id = c.super_class.value
WHERE c.name <> ''
QUALIFY row_number() OVER (PARTITION BY c.name ORDER BY c.sys_id) = 1
