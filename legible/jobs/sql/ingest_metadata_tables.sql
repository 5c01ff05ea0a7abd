-- The rows of both metadata tables.
SELECT 'sys_dictionary' AS table_name, sys_id, name, element, reference.value AS points_to
FROM sys_dictionary
UNION ALL SELECT 'sys_db_object', sys_id, name, NULL, super_class.value FROM sys_db_object
