-- The first conventional label name in each table's scope.
-- uses: known_tables, distinct_elements
SELECT k.table_name, e.element, e.declared_on
FROM known_tables k
LEFT JOIN distinct_elements e
    ON e.table_name = k.table_name AND e.element IN ('name', 'u_name', 'number')
QUALIFY row_number() OVER (
    PARTITION BY k.table_name ORDER BY list_position(['name', 'u_name', 'number'], e.element)) = 1
