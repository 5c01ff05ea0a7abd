-- The link of each resolved reference against its key and target.
-- uses: reference_cells, planned_fields
SELECT table_name, field,
    CASE WHEN coalesce(ref_key, '') = '' THEN 'no_key' WHEN linked_table IS NULL THEN 'no_link'
         WHEN linked_table <> target_table THEN 'other_table'
         WHEN NOT ends_with(link, '/' || ref_key) THEN 'other_id' ELSE 'ok' END AS verdict,
    count(*) AS row_count, min(sys_id) AS example_id
FROM reference_cells JOIN planned_fields USING (table_name, field) WHERE is_set GROUP BY ALL
