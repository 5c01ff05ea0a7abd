-- The keys that match no record.
-- uses: current_references
SELECT target_table, ref_key AS missing_key, count(*) AS reference_count,
    count(DISTINCT (table_name, field)) AS field_count,
    min(updated) AS first_seen, max(updated) AS last_seen
FROM current_references WHERE ref_key IS NOT NULL AND NOT is_found GROUP BY ALL
