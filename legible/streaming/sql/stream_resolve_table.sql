-- Whatever the batches, the stream ends with the rows of the batch job.
-- uses: incident_display
SELECT sys_id, sys_mod_count, number, caller_id, assigned_to, assignment_group, cmdb_ci,
    u_survey_answer, sys_domain
FROM incident_display
