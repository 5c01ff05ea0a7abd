-- What the hot-key estimate approaches: every key's share of its column.
-- uses: base_tables, reference_cells
SELECT table_name, field, ref_key,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, field) AS share
FROM base_tables JOIN reference_cells USING (table_name)
WHERE ref_key IS NOT NULL GROUP BY table_name, field, ref_key
