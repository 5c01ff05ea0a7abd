-- Ids with several rows, and whether any pair of those arrived in the wrong order.
-- uses: versioned_rows
SELECT table_name, sys_id, count(*) AS row_count, count(DISTINCT sys_mod_count) AS version_count,
    row_count - version_count AS repeat_count,
    bool_or(EXISTS (
        FROM versioned_rows b WHERE b.table_name = a.table_name AND b.sys_id = a.sys_id
            AND a.sys_mod_count < b.sys_mod_count AND a.exported_at > b.exported_at
    )) AS out_of_order
FROM versioned_rows a GROUP BY table_name, sys_id HAVING count(*) > 1
