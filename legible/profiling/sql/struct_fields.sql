-- The struct columns of the entity tables.
-- uses: stored_columns
SELECT table_name, column_name AS field FROM stored_columns WHERE is_entity AND kind = 'struct'
