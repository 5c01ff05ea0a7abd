-- The fields that a refresh resolves.
-- uses: resolved_fields
SELECT table_name, field, target_table FROM resolved_fields WHERE level <= 1
