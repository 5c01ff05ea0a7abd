-- What the cardinality estimate approaches.
-- uses: struct_fields, reference_cells
SELECT table_name, field, count(ref_key) AS key_count, count(DISTINCT ref_key) AS distinct_keys
FROM struct_fields LEFT JOIN reference_cells USING (table_name, field) GROUP BY ALL
