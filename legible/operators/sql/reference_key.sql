-- Every reference that is not null.
-- uses: reference_cells
SELECT table_name, sys_id, field, ref_key, link FROM reference_cells WHERE is_entity AND is_set
