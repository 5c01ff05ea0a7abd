-- Own and inherited columns of type 'reference' that name a target.
-- uses: declarations
SELECT table_name, level, element AS field, target_table
FROM declarations WHERE field_type = 'reference' AND names_target
