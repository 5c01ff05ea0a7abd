-- Each ancestor once, at its smallest level.
-- uses: table_ancestors
SELECT table_name, min(level) AS level, ancestor AS declared_on FROM table_ancestors GROUP BY ALL
