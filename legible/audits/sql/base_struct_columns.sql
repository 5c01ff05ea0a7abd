-- The base tables' struct columns: whether any ancestor gives them a target, and whether resolved.
-- uses: base_tables, stored_columns, declarations, label_kinds
SELECT c.table_name, c.column_name AS field,
    EXISTS (FROM declarations d WHERE d.table_name = c.table_name AND d.element = c.column_name
        AND d.has_target) AS is_declared,
    EXISTS (FROM label_kinds l WHERE l.table_name = c.table_name AND l.field = c.column_name
        AND l.kind <> 'struct') AS is_resolved
FROM base_tables JOIN stored_columns c USING (table_name) WHERE c.kind = 'struct'
