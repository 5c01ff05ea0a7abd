-- The top-level columns of the export's tables.
SELECT table_name, column_name,
    CASE WHEN column_type LIKE 'STRUCT(%)' THEN 'struct'
         WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS kind,
    table_name NOT IN ('sys_db_object', 'sys_dictionary') AS is_entity
FROM (
    SELECT 'sys_db_object' AS table_name, * FROM (DESCRIBE sys_db_object)
    UNION ALL SELECT 'sys_dictionary', * FROM (DESCRIBE sys_dictionary)
    UNION ALL SELECT 'task', * FROM (DESCRIBE task)
    UNION ALL SELECT 'incident', * FROM (DESCRIBE incident)
    UNION ALL SELECT 'task_sla', * FROM (DESCRIBE task_sla)
    UNION ALL SELECT 'asmt_assessment_instance', * FROM (DESCRIBE asmt_assessment_instance)
    UNION ALL SELECT 'asmt_metric_result', * FROM (DESCRIBE asmt_metric_result)
    UNION ALL SELECT 'sys_user', * FROM (DESCRIBE sys_user)
    UNION ALL SELECT 'sys_user_group', * FROM (DESCRIBE sys_user_group)
    UNION ALL SELECT 'cmdb_ci', * FROM (DESCRIBE cmdb_ci)
    UNION ALL SELECT 'core_company', * FROM (DESCRIBE core_company)
    UNION ALL SELECT 'asmt_metric', * FROM (DESCRIBE asmt_metric))
