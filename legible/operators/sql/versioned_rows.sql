-- The system columns of the five tables that have versions.
SELECT 'task' AS table_name, sys_id, sys_mod_count, exported_at, sys_domain FROM task
UNION ALL SELECT 'incident', sys_id, sys_mod_count, exported_at, sys_domain FROM incident
UNION ALL SELECT 'task_sla', sys_id, sys_mod_count, exported_at, sys_domain FROM task_sla
UNION ALL SELECT 'asmt_assessment_instance', sys_id, sys_mod_count, exported_at, sys_domain
    FROM asmt_assessment_instance
UNION ALL SELECT 'asmt_metric_result', sys_id, sys_mod_count, exported_at, sys_domain
    FROM asmt_metric_result
