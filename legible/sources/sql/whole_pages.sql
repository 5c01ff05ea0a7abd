-- The most records with which each page arrived whole.
SELECT table_name, pull_id, page_offset, max(json_array_length(body, '$.result'))::BIGINT AS records
FROM api_pages
WHERE http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body, '$.result') = 'ARRAY' END
GROUP BY ALL
