-- Every row of the export as a JSON document, so that the metadata can choose its columns.
WITH documents AS (
    SELECT 'sys_db_object' AS table_name, sys_id, to_json(r) AS doc FROM sys_db_object r
    UNION ALL SELECT 'sys_dictionary', sys_id, to_json(r) FROM sys_dictionary r
    UNION ALL SELECT 'task', sys_id, to_json(r) FROM task r
    UNION ALL SELECT 'incident', sys_id, to_json(r) FROM incident r
    UNION ALL SELECT 'task_sla', sys_id, to_json(r) FROM task_sla r
    UNION ALL SELECT 'asmt_assessment_instance', sys_id, to_json(r) FROM asmt_assessment_instance r
    UNION ALL SELECT 'asmt_metric_result', sys_id, to_json(r) FROM asmt_metric_result r
    UNION ALL SELECT 'sys_user', sys_id, to_json(r) FROM sys_user r
    UNION ALL SELECT 'sys_user_group', sys_id, to_json(r) FROM sys_user_group r
    UNION ALL SELECT 'cmdb_ci', sys_id, to_json(r) FROM cmdb_ci r
    UNION ALL SELECT 'core_company', sys_id, to_json(r) FROM core_company r
    UNION ALL SELECT 'asmt_metric', sys_id, to_json(r) FROM asmt_metric r)
SELECT *, row_number() OVER () AS row_id, (doc ->> 'sys_updated_on')::TIMESTAMP AS updated,
    row_number() OVER (
        PARTITION BY table_name, sys_id ORDER BY (doc ->> 'sys_mod_count')::INT DESC
    ) = 1 AS is_current
FROM documents
