-- Mean scores by group name and question.
-- uses: current_tasks
WITH answers AS (SELECT DISTINCT ON (sys_id) * FROM asmt_metric_result ORDER BY sys_mod_count DESC),
sent AS (SELECT DISTINCT ON (sys_id) * FROM asmt_assessment_instance ORDER BY sys_mod_count DESC)
SELECT g.name AS group_name, m.name AS metric_name, count(*) AS answer_count,
    count(DISTINCT a.instance.value) AS survey_count, avg(a.actual_value) AS mean_score
FROM answers a
LEFT JOIN asmt_metric m ON m.sys_id = a.metric.value
LEFT JOIN sent s ON s.sys_id = a.instance.value
LEFT JOIN current_tasks t ON t.sys_id = s.task_id.value
LEFT JOIN sys_user_group g ON g.sys_id = t.assignment_group.value
WHERE a.actual_value BETWEEN 1 AND 5 GROUP BY ALL
