-- However deliveries are cut, merging them leaves the newest version of each ticket.
-- uses: current_tasks
SELECT sys_id, sys_mod_count, number, state, assigned_to.value AS assigned_to_key,
    sys_updated_on, exported_at
FROM current_tasks
