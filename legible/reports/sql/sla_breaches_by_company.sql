-- Completed clocks by company name and month.
-- uses: current_clocks, current_tasks
SELECT c.name AS company_name, date_trunc('month', s.end_time)::DATE AS end_month,
    count(*) AS clock_count, count(*) FILTER (s.has_breached) AS breach_count,
    breach_count / clock_count AS breach_rate
FROM current_clocks s
LEFT JOIN current_tasks t ON t.sys_id = s.task.value
LEFT JOIN core_company c ON c.sys_id = t.company.value
WHERE s.stage = 'completed' GROUP BY company_name, end_month
