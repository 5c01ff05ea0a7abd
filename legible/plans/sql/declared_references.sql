-- Own and inherited columns of type 'reference'.
-- uses: declarations
SELECT table_name, declaration_id, declared_on, level, element AS field, target_table, display
FROM declarations WHERE field_type = 'reference'
