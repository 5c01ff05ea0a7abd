-- The runs of places in each pull that no whole page covers.
-- uses: whole_pages
WITH pulls AS (SELECT table_name, pull_id, max(total_count) AS total FROM api_pages GROUP BY ALL),
absent AS (
    SELECT table_name, pull_id, unnest(range(total)) AS place FROM pulls
    EXCEPT
    SELECT table_name, pull_id, unnest(range(page_offset, page_offset + records)) FROM whole_pages),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY table_name, pull_id ORDER BY place) AS run
    FROM absent)
SELECT table_name, pull_id, min(place) AS page_offset, count(*) AS missing
FROM runs GROUP BY table_name, pull_id, run
UNION ALL
SELECT table_name, pull_id, coalesce(max(page_offset + records), 0), NULL
FROM pulls LEFT JOIN whole_pages USING (table_name, pull_id) WHERE total IS NULL GROUP BY ALL
