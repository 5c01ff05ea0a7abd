-- Answers with labels in place of references.
-- uses: shown_values, tenants
WITH v AS (FROM shown_values WHERE table_name = 'asmt_metric_result')
SELECT a.* REPLACE (i.shown AS instance, m.shown AS metric, r.shown AS respondent,
    s.shown AS source_id, tenant AS sys_domain)
FROM asmt_metric_result a
LEFT JOIN v i ON i.field = 'instance' AND i.ref_key = a.instance.value
LEFT JOIN v m ON m.field = 'metric' AND m.ref_key = a.metric.value
LEFT JOIN v r ON r.field = 'respondent' AND r.ref_key = a.respondent.value
LEFT JOIN v s ON s.field = 'source_id' AND s.ref_key = a.source_id.value
LEFT JOIN tenants ON text = a.sys_domain
