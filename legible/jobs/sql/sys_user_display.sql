-- Users with labels in place of references; their tenant is a true reference.
-- uses: shown_values
WITH v AS (FROM shown_values WHERE table_name = 'sys_user')
SELECT u.* REPLACE (
    m.shown AS manager, c.shown AS company, l.shown AS location, d.shown AS sys_domain)
FROM sys_user u
LEFT JOIN v m ON m.field = 'manager' AND m.ref_key = u.manager.value
LEFT JOIN v c ON c.field = 'company' AND c.ref_key = u.company.value
LEFT JOIN v l ON l.field = 'location' AND l.ref_key = u.location.value
LEFT JOIN v d ON d.field = 'sys_domain' AND d.ref_key = u.sys_domain.value
