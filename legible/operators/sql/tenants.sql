-- The id in each distinct tenant text.
-- uses: stored_rows
SELECT text, CASE WHEN json_valid(text) THEN json_extract_string(text, '$.value') END AS tenant
FROM (SELECT DISTINCT doc ->> 'sys_domain' AS text FROM stored_rows)
