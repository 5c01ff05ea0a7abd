-- The nearest flag on any ancestor, else the first conventional name.
-- uses: known_tables, declarations
WITH winners AS (
    SELECT table_name, if(display, 'flag', 'fallback') AS chosen_by, element, declared_on, level
    FROM declarations
    WHERE is_named AND (display OR element IN ('name', 'u_name', 'number'))
    QUALIFY row_number() OVER (
        PARTITION BY table_name
        ORDER BY if(display, 0, list_position(['name', 'u_name', 'number'], element)),
            level, element
    ) = 1)
SELECT table_name, coalesce(chosen_by, 'none') AS chosen_by, element, declared_on, level
FROM known_tables LEFT JOIN winners USING (table_name)
