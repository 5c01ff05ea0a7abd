-- The base tables of the standard export, in order.
SELECT * FROM (VALUES
    (1, 'asmt_metric_result'), (2, 'asmt_assessment_instance'), (3, 'incident'), (4, 'task'),
    (5, 'sys_user_group'), (6, 'sys_user'), (7, 'task_sla')) AS listed (place, table_name)
