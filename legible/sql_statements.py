"""Reference implementations of the built-in queries in DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, and the tests compare the Spark
queries against them. They expect the export's tables to be registered as views. A statement
declares its dependencies on other statements with a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str, **overrides: str) -> str:
    """Build the named statement, with its transitive dependencies as common table expressions.

    ``overrides`` replaces the SQL of individual CTEs, for example to change ``base_tables``.
    """
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        if cte not in sql_by_name:
            sql_by_name[cte] = overrides.get(cte) or _read_sql_file(cte)
            dependencies[cte] = [
                dep
                for line in _USES_PATTERN.findall(sql_by_name[cte])
                for dep in line.split(", ")
            ]
            pending += dependencies[cte]
    cte_order = TopologicalSorter(dependencies).static_order()
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in cte_order
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _read_sql_file(name: str) -> str:
    files = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise KeyError(f"{len(files)} statements are called {name!r}")
    return files[0].read_text(encoding="utf-8")
