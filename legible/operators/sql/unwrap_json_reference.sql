-- The tenant id of every versioned row.
-- uses: versioned_rows, tenants
SELECT table_name, sys_id, sys_mod_count, tenant AS sys_domain
FROM versioned_rows r LEFT JOIN tenants ON text = r.sys_domain
