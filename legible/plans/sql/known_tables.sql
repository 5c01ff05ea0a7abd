-- Every non-empty table name in the metadata.
SELECT name AS table_name FROM sys_db_object WHERE name <> ''
UNION SELECT name FROM sys_dictionary WHERE name <> ''
