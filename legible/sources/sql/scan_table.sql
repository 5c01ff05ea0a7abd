-- All tickets, with each reference shown as its key.
SELECT * REPLACE (
    opened_by.value AS opened_by, assigned_to.value AS assigned_to,
    assignment_group.value AS assignment_group, cmdb_ci.value AS cmdb_ci,
    company.value AS company, location.value AS location, parent.value AS parent)
FROM task
