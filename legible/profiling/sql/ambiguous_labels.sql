-- Labels that several records of a table share.
-- uses: label_index
SELECT table_name, lower(trim(label, ' ')) AS folded_label, count(*) AS record_count,
    count(DISTINCT label) AS spelling_count, min(sys_id) AS first_id
FROM label_index WHERE folded_label <> '' GROUP BY ALL HAVING count(*) > 1
