-- Current references counted by what became of their key.
-- uses: planned_fields, current_references
SELECT table_name, field, target_table,
    count(is_found) FILTER (ref_key IS NULL) AS no_key,
    count(ref_key) FILTER (NOT is_found) AS dangling,
    count(*) FILTER (is_found AND label IS NULL) AS no_label,
    count(label) AS labelled
FROM planned_fields LEFT JOIN current_references USING (table_name, field, target_table)
GROUP BY ALL
