-- The twenty most referenced records of each target.
-- uses: current_references
SELECT target_table,
    row_number() OVER (PARTITION BY target_table ORDER BY count(*) DESC, ref_key)::INT AS place,
    ref_key AS sys_id, label, count(*) AS reference_count,
    count(DISTINCT table_name) AS table_count
FROM current_references WHERE is_found GROUP BY target_table, ref_key, label
QUALIFY place <= 20
