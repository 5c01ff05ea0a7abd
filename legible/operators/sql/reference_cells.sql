-- One row for each stored row and struct column.
-- uses: stored_rows, stored_columns
SELECT table_name, is_entity, row_id, sys_id, is_current, updated, column_name AS field,
    (doc ->> column_name) IS NOT NULL AS is_set,
    (doc -> column_name) ->> 'value' AS ref_key,
    (doc -> column_name) ->> 'link' AS link,
    CASE WHEN contains(link, '/table/')
         THEN regexp_extract(link, '(?s)^.*/table/([^/]*)', 1) END AS linked_table
FROM stored_rows JOIN stored_columns USING (table_name)
WHERE kind = 'struct'
