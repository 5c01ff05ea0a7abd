-- Watch lists with names in place of user ids.
-- uses: current_tasks
WITH entries AS (
    SELECT sys_id, nullif(trim(unnest(parts), ' '), '') AS entry,
        generate_subscripts(parts, 1) AS place
    FROM (SELECT sys_id, string_split(watch_list, ',') AS parts FROM current_tasks))
SELECT e.sys_id, count(e.entry)::INT AS entry_count, count(u.name)::INT AS labelled_count,
    coalesce(string_agg(coalesce(u.name, e.entry), ', ' ORDER BY e.place), '') AS watchers
FROM entries e LEFT JOIN sys_user u ON u.sys_id = e.entry
GROUP BY e.sys_id
